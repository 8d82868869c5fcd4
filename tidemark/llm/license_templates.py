"""Templates for common public licences: full texts, titles, standard headers and notices.

Related licences can differ by a single word or digit, which a similarity score cannot reliably
distinguish. Templates therefore mark required phrases with «guillemets», and a passage must contain
them to match. A passage with no recognised version matches an unversioned template, which
identifies the licence family, such as ``GPL`` or ``CC-BY-NC``.
"""

from __future__ import annotations

from collections.abc import Iterator

# Full texts of short licences and standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the «Apache License, Version 2.0» (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
«{name}» as published by the Free Software Foundation{choice}.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
You should have received a copy of the {name} along with this program.
"""
_GNU_VERSION_CLAUSE = (
    ", either «version {}» of the License, or (at your option) any later version"
)

_GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the
«{name}»{choice} published by the Free Software Foundation; with no Invariant Sections, no
Front-Cover Texts, and no Back-Cover Texts.
"""
_GFDL_VERSION_CLAUSE = ", «Version {}» or any later version"

_MPL_2_0_HEADER = """
This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2.0». If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_MPL_1_1_HEADER = """
The contents of this file are subject to the «Mozilla Public License Version 1.1» (the "License");
you may not use this file except in compliance with the License.
"""

_ARTISTIC_PREAMBLE = """
The intent of this document is to state the conditions under which a Package may be copied, such
that the Copyright Holder maintains some semblance of artistic control over the development of the
package
"""

# GNU licences as (family, kind, version, date); the version and date are as given in the title.
_GNU_LICENSES = (
    ("GPL", "General Public", "1", "February 1989"),
    ("GPL", "General Public", "2", "June 1991"),
    ("GPL", "General Public", "3", "29 June 2007"),
    ("LGPL", "Library General Public", "2", "June 1991"),
    ("LGPL", "Lesser General Public", "2.1", "February 1999"),
    ("LGPL", "Lesser General Public", "3", "29 June 2007"),
    ("AGPL", "Affero General Public", "3", "19 November 2007"),
    ("GFDL", "Free Documentation", "1.1", "March 2000"),
    ("GFDL", "Free Documentation", "1.2", "November 2002"),
    ("GFDL", "Free Documentation", "1.3", "3 November 2008"),
)

# Creative Commons licence codes and the full names of their terms.
_CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CC_EDITIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Names of the remaining licences as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ["the «MIT License»"],
    "ISC": ["the «ISC License»"],
    "BSD": ["the «BSD License»"],
    "BSD-2-Clause": ["the «BSD 2-Clause» License"],
    "BSD-3-Clause": ["the «BSD 3-Clause» License"],
    "Apache": ["the «Apache License»"],
    "Apache-2.0": ["the «Apache License, Version 2.0»", "the «Apache 2.0» License"],
    "Artistic": ["the «Artistic License»"],
    "Artistic-2.0": ["the «Artistic License 2.0»"],
    "MPL": ["the «Mozilla Public License»"],
    "MPL-1.1": ["the «Mozilla Public License, Version 1.1»"],
    "MPL-2.0": ["the «Mozilla Public License, Version 2.0»"],
    "CC0-1.0": ["«CC0 1.0»", "«CC0 1.0» Universal"],
}

# Common phrasings of a licence notice.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)


def _notice_templates(license_id: str, *names: str) -> list[tuple[str, str]]:
    notices = [
        notice_format.format(name)
        for notice_format in _NOTICE_FORMATS
        for name in names
    ]
    return [
        (license_id, text)
        for text in (f"SPDX-License-«Identifier: {license_id}»", *notices)
    ]


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for family, kind, version, release_date in _GNU_LICENSES:
        license_id = f"{family}-{float(version)}"
        name = f"GNU {kind} License"
        header = _GNU_HEADER
        version_clause = _GNU_VERSION_CLAUSE
        if family == "GFDL":
            header = _GFDL_HEADER
            version_clause = _GFDL_VERSION_CLAUSE
        yield license_id, header.format(
            name=name, choice=version_clause.format(version)
        )
        yield license_id, f"«{name} Version {version}», {release_date}"
        yield from _notice_templates(
            license_id, f"the «{name}, version {version}»", f"the «{name} v{version}»"
        )
        yield family, header.format(name=name, choice="")
        yield from _notice_templates(family, f"the «{name}»")


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for code in _CC_LICENSES:
        name = "Commons " + "-".join(_CC_TERMS[part] for part in code.split("-"))
        yield from _notice_templates(
            f"CC-{code}", f"«CC {code}»", f"a Creative «{name}»"
        )
        for version, edition in _CC_EDITIONS.items():
            # "NoDerivs" was renamed to "NoDerivatives" in version 4.0.
            name_variant = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            full_name = f"a Creative «{name_variant} {version}» {edition} License"
            yield from _notice_templates(
                f"CC-{code}-{version}", f"«CC {code} {version}»", full_name
            )


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as distinct ``(license_id, text)`` pairs."""
    templates = [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD.format(third_clause="")),
        ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        ("Apache-2.0", _APACHE_HEADER),
        ("Artistic-1.0", _ARTISTIC_PREAMBLE),
        ("MPL-1.1", _MPL_1_1_HEADER),
        ("MPL-2.0", _MPL_2_0_HEADER),
        ("CC0-1.0", "Creative Commons Legal Code «CC0 1.0» Universal"),
        ("All-Rights-Reserved", "All rights reserved"),
        *_gnu_templates(),
        *_creative_commons_templates(),
        *(
            template
            for license_id, names in _LICENSE_NAMES.items()
            for template in _notice_templates(license_id, *names)
        ),
    ]
    return list(dict.fromkeys(templates))
