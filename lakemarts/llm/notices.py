"""Templates of licence notices and licence files, by SPDX licence identifier."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text that states a licence.

    ``needed`` words have to occur: without them the text states another licence or version. A
    ``title`` states the licence only where a file begins with it.
    """

    license: str
    text: str
    needed: str = ""
    title: bool = False


GNU = {
    ("GPL", "2.0"): ("General", "2", "June 1991"),
    ("GPL", "3.0"): ("General", "3", "29 June 2007"),
    ("LGPL", "2.0"): ("Library General", "2", "June 1991"),
    ("LGPL", "2.1"): ("Lesser General", "2.1", "February 1999"),
    ("LGPL", "3.0"): ("Lesser General", "3", "29 June 2007"),
    ("AGPL", "3.0"): ("Affero General", "3", "19 November 2007"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""


def _gnu() -> list[Template]:
    found = []
    for (short, number), (kind, version, date) in GNU.items():
        name = f"{short}-{number}"
        work = "library" if short == "LGPL" else "program"
        header = (
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version."
        )
        notice = f"This work is licensed under the GNU {kind} Public License, version {version}"
        found += [
            Template(name, notice, f"{kind} {version}"),
            Template(name, header, f"{kind} {version}"),
            Template(name, f"GNU {kind} Public License Version {version}, {date}", f"{kind} {version}", title=True),
        ]
    return found


def _creative_commons() -> list[Template]:
    found = [
        Template("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal", "CC0"),
        Template("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "CC0", title=True),
    ]
    for short, kind in CREATIVE_COMMONS.items():
        opening = f'{kind} 4.0 International Creative Commons Corporation ("Creative Commons") is not a law firm and'
        found += [
            Template(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0", f"{short} 4"),
            Template(f"CC-{short}-4.0", opening, f"{kind} 4", title=True),
        ]
    return found


def _spdx(names: list[str]) -> list[Template]:
    return [Template(n, f"SPDX-License-Identifier: {n}", n) for n in names]


_STATED = [
    Template("MIT", "Released under the MIT License", "MIT"),
    Template("MIT", "Licensed under the MIT License", "MIT"),
    Template("MIT", MIT_TEXT),
    Template("ISC", ISC_TEXT),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "2"),
    Template("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "3"),
    Template("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER, "endorse"),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"),
    Template("Apache-2.0", APACHE_HEADER, "Apache 2"),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004", "Apache 2", title=True),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla 2"),
    Template("MPL-2.0", MPL_HEADER, "Mozilla 2"),
    Template("MPL-2.0", "Mozilla Public License Version 2.0", "Mozilla 2", title=True),
    *_gnu(),
    *_creative_commons(),
]
TEMPLATES = (*_STATED, *_spdx(sorted({t.license for t in _STATED})))
