"""Texts of common software and content licences, and the notices that refer to them.

Keys are SPDX licence identifiers. Placeholders stand only in copyright lines, which are not compared.
The longer texts lie in the folder `licences`, in files named by identifier.
"""

from importlib.resources import files

MIT = """Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Copyright (c) <year> <owner>

Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act
of relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _gnu_headers(identifier: str, name: str, version: str) -> list[tuple[str, str]]:
    """The file headers of a GNU licence, with both ways to end them."""
    headers = []
    for ending, terms in (
        ("only", f"version {version} of the License."),
        ("or-later", f"either version {version} of the License, or (at your option) any later version."),
    ):
        for subject in ("This program", "This library"):
            grant = (
                f"{subject} is free software{{}} you can redistribute it and/or modify it under the terms of the GNU {name} "
                f"as published by the Free Software Foundation{{}} {terms}\n\n{subject} is distributed in the hope that it will be "
                "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                f"PARTICULAR PURPOSE. See the GNU {name} for more details."
            ).format(":" if version[0] == "3" else ";", "," if version[0] == "3" else ";")
            receipt = f"You should have received a copy of the GNU {name} along with {subject.lower()}"
            endings = ["", f"{receipt}. If not, see <https://www.gnu.org/licenses/>.", (
                f"{receipt}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
            )]
            headers += [(f"{identifier}-{ending}", f"{grant}\n\n{end}") for end in endings]
    return headers


def _with_titles(identifier: str, text: str, *titles: str) -> list[tuple[str, str]]:
    return [(identifier, f"{title}\n\n{text}") for title in ("", *titles)]


def _long_text(identifier: str, title_lines: int) -> list[tuple[str, str]]:
    """A text of the folder, with and without its title and what follows its terms."""
    text = (files(__package__) / "licences" / f"{identifier}.txt").read_text(encoding="utf-8")
    end = "END OF TERMS AND CONDITIONS"
    terms = text.split(end)[0]
    texts = []
    for whole in dict.fromkeys([text, terms, terms + end if end in text else text]):
        lines = [line for line in whole.split("\n") if line.strip()]
        texts += [(identifier, "\n".join(lines)), (identifier, "\n".join(lines[title_lines:]))]
    return texts


LICENCE_TEXTS = [
    *_with_titles("MIT", MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
    *_with_titles("ISC", ISC, "ISC License", "The ISC License", "ISC License (ISC)"),
    *_with_titles("BSD-2-Clause", _BSD_GRANT + _BSD_WARRANTY, "BSD 2-Clause License", "The BSD 2-Clause License"),
    *_with_titles("BSD-3-Clause", _BSD_GRANT + _BSD_NAMES + _BSD_WARRANTY, "BSD 3-Clause License", "The BSD 3-Clause License"),
    *_with_titles("Unlicense", UNLICENSE, "The Unlicense"),
    *_long_text("Apache-2.0", 3),
    *_long_text("CC0-1.0", 2),
    *_long_text("GPL-1.0-only", 2),
    *_long_text("GPL-2.0-only", 2),
    *_long_text("GPL-3.0-only", 2),
    *_long_text("LGPL-2.0-only", 2),
    *_long_text("LGPL-2.1-only", 2),
    *_long_text("LGPL-3.0-only", 2),
    *_long_text("GFDL-1.2-only", 2),
    *_long_text("GFDL-1.3-only", 2),
    *_long_text("MPL-1.1", 2),
    *_long_text("MPL-2.0", 1),
    # Headers of files.
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-2.0", MPL_HEADER),
    *_gnu_headers("GPL-2.0", "General Public License", "2"),
    *_gnu_headers("GPL-3.0", "General Public License", "3"),
    *_gnu_headers("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_headers("LGPL-3.0", "Lesser General Public License", "3"),
    # Notices that stand for a longer text.
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
