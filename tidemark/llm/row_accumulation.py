"""Row-wise divergences between sparse distributions, as in Gustavson's sparse matrix product.

Each group has a *share* (a scaled probability) for every term, but stores only the shares of terms
it uses; the rest default to its *baseline*. The divergence between two groups is the sum of
:func:`triangular_discrimination` over all terms. It is computed from the two baselines, then
corrected for terms used by either group, and finally for terms used by both. Only the last step
requires joining the two groups on term.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemark.llm.arrays import lengths_to_offsets


class Postings(NamedTuple):
    """Sparse matrix: group ``groups[i]`` has ``shares[i]`` for ``terms[i]``. IDs are zero-based."""

    groups: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    baselines: np.ndarray

    def ordered_by(
        self, keys: np.ndarray, num_keys: int
    ) -> tuple[Postings, np.ndarray]:
        """Return the postings sorted by ``keys``, and the offsets of the ``num_keys`` keys."""
        order = np.argsort(keys, kind="stable")
        ordered = Postings(*(column[order] for column in self[:3]), self.baselines)
        return ordered, lengths_to_offsets(np.bincount(keys, minlength=num_keys))


def triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the triangular discrimination of two positive shares below 2^31, rounded down."""
    return (p - q) ** 2 // (p + q)


def divergence_rows(
    groups: Postings, peers: Postings, vocab_size: int
) -> Iterator[np.ndarray]:
    """For each of ``groups``, yield its divergence from each of ``peers`` over the vocabulary.

    Terms may be sharded across several calls and the resulting rows summed. In that case, pass the
    full ``vocab_size`` to exactly one call and 0 to the others.
    """
    num_terms = 1 + max(groups.terms.max(initial=0), peers.terms.max(initial=0))
    inverted_index, term_offsets = peers.ordered_by(peers.terms, num_terms)
    rows, row_offsets = groups.ordered_by(groups.groups, len(groups.baselines))
    # Comparing against a baseline only needs a histogram of share values, not the terms themselves.
    hist_keys, hist_counts = np.unique(
        peers.groups << 32 | peers.shares, return_counts=True
    )
    hist_peers = hist_keys >> 32
    hist_shares = hist_keys & 0xFFFFFFFF

    for baseline, start, end in zip(groups.baselines, row_offsets, row_offsets[1:]):
        row_terms = rows.terms[start:end]
        row_shares = rows.shares[start:end]
        base_divergence = triangular_discrimination(baseline, peers.baselines)
        shares, share_counts = np.unique(row_shares, return_counts=True)
        sums = vocab_size * base_divergence + share_counts @ (
            triangular_discrimination(shares[:, None], peers.baselines)
            - base_divergence
        )
        peer_correction = (
            triangular_discrimination(baseline, hist_shares)
            - base_divergence[hist_peers]
        )
        np.add.at(sums, hist_peers, hist_counts * peer_correction)

        lengths = term_offsets[row_terms + 1] - term_offsets[row_terms]
        matches = np.repeat(
            term_offsets[row_terms] - lengths_to_offsets(lengths)[:-1], lengths
        )
        matches += np.arange(len(matches))
        p = np.repeat(row_shares, lengths)
        q = inverted_index.shares[matches]
        peer_ids = inverted_index.groups[matches]
        already_counted = (
            triangular_discrimination(p, peers.baselines[peer_ids])
            + triangular_discrimination(baseline, q)
            - base_divergence[peer_ids]
        )
        np.add.at(sums, peer_ids, triangular_discrimination(p, q) - already_counted)
        yield sums
