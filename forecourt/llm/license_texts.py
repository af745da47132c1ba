"""Text templates for common licenses and license notices, labeled by SPDX identifier."""

from dataclasses import dataclass

PUBLIC_DOMAIN = "public-domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. Bracketed words distinguish it from similar licenses and must all match."""

    license: str
    terms: str
    wording: str


MIT = """
[Permission is hereby granted], free of charge, to any person obtaining a copy of this software and associated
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

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
[Redistribution and use] in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name} Public]
License as published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any
later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of the MPL was not
distributed with this file, You can obtain one at mozilla.org/MPL/2.0/.
"""

UNLICENSE = """
This is free and [unencumbered] software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# GNU licenses as (identifier, words preceding "Public License", version).
GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

# Creative Commons licenses as (code, name, terms).
CREATIVE_COMMONS = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, MIT),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the [MIT License]"),
    LicenseTemplate("ISC", PERMISSIVE, ISC),
    LicenseTemplate("ISC", PERMISSIVE, "Released under the [ISC License]"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_CONDITIONS + BSD_DISCLAIMER),
    LicenseTemplate(
        "BSD-2-Clause", PERMISSIVE, "Released under the [BSD 2-Clause] License"
    ),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER
    ),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, "Released under the [BSD 3-Clause] License"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", PERMISSIVE, "Licensed under the [Apache] License, Version [2].0"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, MOZILLA_HEADER),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "Licensed under the [Mozilla] Public License, Version [2].0",
    ),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, UNLICENSE),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "[CC0 1.0] Universal"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "[All rights reserved]"
    ),
    *(
        LicenseTemplate(
            identifier, COPYLEFT, wording.format(name=name, version=version)
        )
        for identifier, name, version in GNU_LICENSES
        for wording in (
            GNU_HEADER,
            "Licensed under the [GNU {name} Public] License, version [{version}]",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", terms, wording)
        for code, name, terms in CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for wording in (
            f"Licensed under [CC {code} {version}]",
            f"Under a [Creative Commons {name} {version}] License",
        )
    ),
)

# Maps alternative spellings to the canonical spelling used in the templates.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivs": "noderivatives",
}
