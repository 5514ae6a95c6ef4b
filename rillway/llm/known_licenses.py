"""The built-in license catalogue: full texts of short licenses, digests of long ones, and common license notices.

Licenses are keyed by SPDX identifier. Use ``licenses.read_license_texts`` to load additional texts.
"""

from collections.abc import Iterator
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

# Opening paragraphs of the source file headers that each license recommends.
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {family} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_HEADERS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
    """,
}

_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
}

# SHA-256 digests of each long license's canonical form, with and without its "how to apply" appendix, if any.
_DIGESTS = {
    "Apache-2.0": (
        "ad453d3fec67cf89735a4e1f0664c00e9103e6f5db2d4e8d2da21d6fa938fcf3",
        "d88cf585fb7a7b7697b7a6ad65b35b66319d29b6c8b45995eefe85710bb7ad77",
    ),
    "Artistic-1.0-Perl": (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    "CC0-1.0": ("4ce633fa20a384ee749624283216a478a3954de468799908de33b7111b71f3db",),
    "GFDL-1.2": ("14d7cb1f2f4ab09c5b38733a11c56491926bbc58cc236c129d09cbcf088a7325",),
    "GFDL-1.3": ("2eb68d3aa5766687531e81d62cf23da9b0d5570c3ccad7ae77ef0453014de39a",),
    "GPL-1.0": (
        "42bfbd13c07a001a0317d3292bb822f38c31b5f4bf0e36043476b9317d48fad6",
        "ed6fa0792943aa3191794cb45ca06915b44df9646495141bbe8b822eb54c6605",
    ),
    "GPL-2.0": (
        "fe176cafffa2c1ba9e2dfe55a80c3ab5773119771e337955384202efd7d4ebbf",
        "06143679bb24e36da35515f18e869f1cfafb4c0d516967c0018a0bc506af500f",
    ),
    "GPL-3.0": (
        "5c104515274bd2df6b72398f6c91068fa4f50b6b2f65d8f5a418c4872f10d7dc",
        "37d119492a85f073ce62aeaa683cdccd4b1e9f3ab9e6e4f0dbd85f7110c38de8",
    ),
    "LGPL-2.0": (
        "b52c52caeeec187e542bb72773615124aa970146f02b339eeaad118bab3e330a",
        "49d9ceecefca00eb05373c1f66d5826a0c3071ce469ac27ff7dfb50153e9d098",
    ),
    "LGPL-2.1": (
        "fd58a1b985a3221582f02cc210ab8762404c72903d1bd4150b0fce9d7f153132",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
    ),
    "LGPL-3.0": ("3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",),
    "MPL-1.1": ("761690d1d6acca052e51aebc4d26e892df5d7b6d3f4df767292d9444b710ac3f",),
    "MPL-2.0": ("67cd926481cbd29aaf316ce8d4888368cab666410d0cd00b0a4c212ed4c20c51",),
}

# License families as (SPDX identifier prefix, full name, versions).
_FAMILIES = (
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
)
# A notice consists of one phrase from each tuple, followed by a license name.
_NOTICE_PARTS = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "a", "the terms of the"),
)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for every variant of the built-in license texts, headers and notices."""
    for spdx_id, text in _TEXTS.items():
        for title in ("", "{0} License", "The {0} License", "The {0} License ({0})"):
            yield spdx_id, title.format(spdx_id) + text
    yield from _HEADERS.items()
    for (prefix, family, versions), work in product(
        _FAMILIES, ("program", "library", "file")
    ):
        for version in versions if prefix.endswith("GPL") else ():
            header = _GNU_HEADER.format(
                work=work, family=family, version=version.removesuffix(".0")
            )
            yield f"{prefix}-{version}-or-later", header
    openings = [
        "License:",
        "SPDX-License-Identifier:",
        *map(" ".join, product(*_NOTICE_PARTS)),
    ]
    for (spdx_id, name), opening in product(_iter_license_names(), openings):
        yield spdx_id, f"{opening} {name}"


def iter_license_digests() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, digest)`` for every precomputed digest of a long license."""
    return (
        (spdx_id, digest) for spdx_id, digests in _DIGESTS.items() for digest in digests
    )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for spdx_id in (*_TEXTS, "Unlicense", "Zlib"):
        yield from ((spdx_id, spdx_id), (spdx_id, f"{spdx_id} License"))
    for prefix, family, versions in _FAMILIES:
        for version in versions:
            for number in dict.fromkeys([version, version.removesuffix(".0")]):
                names = [
                    f"{prefix} {number}",
                    f"{prefix} {number} License",
                    f"{family} {number}",
                ]
                if prefix.startswith("CC"):
                    names += [
                        f"{family} {number} License",
                        f"{family} {number} International License",
                    ]
                else:
                    names += [
                        f"{prefix} v{number}",
                        f"{family} v{number}",
                        f"{family}, version {number}",
                    ]
                yield from ((f"{prefix}-{version}", name) for name in names)
