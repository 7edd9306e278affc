"""Licence texts, file headers and short notices, each with its relatives.

Related licences differ in a few words, so every wording that is in use for
one version or variant stands here for all of them.  A text that departs from
the usual wording then departs equally from all relatives, and the words that
tell them apart decide.
"""

from __future__ import annotations

from itertools import product

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT_0 = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so.
""" + _AS_IS
_0BSD = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization.
"""
_BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY {0} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {1} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_HEADER = """
This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {thing}. If not, {ending}
"""
_GNU_ENDINGS = [
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    "write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA.",
]
_GNU = [(family, name, version) for family, name, versions in [
    ("GPL", "General Public License", ["1", "2", "3"]), ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]), ("AGPL", "Affero General Public License", ["3"]),
] for version in versions]
# The long licences are told by their title and first sentences.
_OPENINGS = [
    ("AGPL-3.0", """
GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.
<https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but changing
it is not allowed. Preamble The GNU Affero General Public License is a free, copyleft license for software and other
kinds of works, specifically designed to ensure
"""),
    ("Apache-2.0", """
Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,
AND DISTRIBUTION 1. Definitions. 'License' shall mean the terms and conditions for use, reproduction, and distribution
as defined by Sections 1 through 9 of this document. 'Licensor' shall mean the copyright owner or entity authorized by
the copyright owner that is granting the License. 'Legal Entity' shall
"""),
    ("CC0-1.0", """
Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE
LEGAL SERVICES. DISTRIBUTION OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP. CREATIVE COMMONS
PROVIDES THIS INFORMATION ON AN 'AS-IS' BASIS. CREATIVE COMMONS MAKES NO WARRANTIES REGARDING THE USE OF THIS DOCUMENT
OR THE INFORMATION OR WORKS PROVIDED HEREUNDER, AND DISCLAIMS
"""),
    ("GPL-1.0", """
GNU GENERAL PUBLIC LICENSE Version 1, February 1989 Copyright (C) 1989 Free Software Foundation, Inc. 51 Franklin St,
Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim copies of this license
document, but changing it is not allowed. Preamble The license agreements of most software companies try to keep users
at the mercy of those
"""),
    ("GPL-2.0", """
GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., 51 Franklin
Street, Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim copies of this
license document, but changing it is not allowed. Preamble The licenses for most software are designed to take away
your freedom to share and
"""),
    ("GPL-3.0", """
GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.
<https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but changing
it is not allowed. Preamble The GNU General Public License is a free, copyleft license for software and other kinds of
works. The licenses for most software and
"""),
    ("LGPL-2.0", """
GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 Free Software Foundation, Inc. 51 Franklin
Street, Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim copies of this
license document, but changing it is not allowed. [This is the first released version of the library GPL. It is
numbered 2 because it
"""),
    ("LGPL-2.1", """
GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed. [This is the first released version of the Lesser
GPL. It also counts as the
"""),
    ("LGPL-3.0", """
GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.
<https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but changing
it is not allowed. This version of the GNU Lesser General Public License incorporates the terms and conditions of
version 3 of the GNU General Public License,
"""),
    ("MPL-1.1", """
MOZILLA PUBLIC LICENSE Version 1.1 --------------- 1. Definitions. 1.0.1. 'Commercial Use' means distribution or
otherwise making the Covered Code available to a third party. 1.1. 'Contributor' means each entity that creates or
contributes to the creation of Modifications. 1.2. 'Contributor Version' means the combination of the Original Code,
prior Modifications used by a Contributor, and the Modifications made by that
"""),
    ("MPL-2.0", """
Mozilla Public License Version 2.0 ================================== 1. Definitions -------------- 1.1. 'Contributor'
means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software. 1.2.
'Contributor Version' means the combination of the Contributions of others (if any) used by a Contributor and that
particular Contributor's Contribution. 1.3. 'Contribution' means Covered Software of a particular Contributor. 1.4.
"""),
]
_CC_PARTS = {
    "BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}
_CC_SCOPES = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic", "": ""}


def gnu_notices() -> list[tuple[str, str]]:
    """File headers and short notices of the GNU licences in all versions; short ones may name no version."""
    found = []
    for family, name, version in _GNU:
        license = f"{family}-{version if '.' in version else version + '.0'}"
        found += [(license, _GNU_HEADER.format(thing=thing, name=name, version=version, ending=ending))
                  for thing, ending in product(["program", "library"], _GNU_ENDINGS)]
        found += [(license, f"under the {called} {number}") for called, number in product(
            [f"GNU {name}", f"GNU {family}", family], [f"version {version}", f"v{version}", license.split("-")[1]])]
        found += [(license, f"under the {family}v{version}"), (family, f"under the GNU {name}"),
                  (family, f"under the GNU {family}"), (family, f"under the {family}")]
    return found


def bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with two, three and four clauses."""
    clauses = {"BSD-2-Clause": "", "BSD-3-Clause": "3. " + _BSD_NAMES,
               "BSD-4-Clause": _BSD_ADVERTISING + "4. " + _BSD_NAMES}
    holders = [("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE COPYRIGHT HOLDER OR CONTRIBUTORS"),
               ("THE REGENTS AND CONTRIBUTORS", "THE REGENTS OR CONTRIBUTORS")]
    return [(license, _BSD_START + more + _BSD_END.format(*who)) for (license, more), who in product(
        clauses.items(), holders)]


def creative_commons_notices() -> list[tuple[str, str]]:
    """Long and short notices of the six Creative Commons licences in all versions, spellings and unversioned."""
    start = "This work is licensed under a Creative Commons"
    found = [("CC", f"{start} License.")]
    kinds = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
    for short, (version, scope) in product(kinds, _CC_SCOPES.items()):
        license = f"CC-{short}-{version}".rstrip("-")
        found += [(license, f"{start} {'-'.join(parts)} {version} {scope} License.")
                  for parts in product(*(_CC_PARTS[part] for part in short.split("-")))]
        found.append((license, f"Licensed under CC {short} {version}."))
    return found


def named_notices() -> list[tuple[str, str]]:
    """Short notices that give a licence's name, and its SPDX identifier in file headers."""
    names = {
        "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "BSD": ["BSD License"],
        "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
        "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
        "Apache": ["Apache License"], "MPL": ["Mozilla Public License"],
        "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
        "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    }
    identified = {"MIT", "MIT-0", "0BSD", "Unlicense", "CC0-1.0", "BSD-4-Clause", *names} - {"BSD", "Apache", "MPL"}
    identified |= {license for license, _ in gnu_notices() + creative_commons_notices() if license[-1].isdigit()}
    return [(license, f"under the {name}") for license, called in names.items() for name in called] + [
        (license, f"License-Identifier: {license}") for license in sorted(identified)]


def common_templates() -> list[tuple[str, str]]:
    """All of them as pairs of licence name and text."""
    return [("MIT-0", _MIT_0), ("0BSD", _0BSD), ("Zlib", _ZLIB), ("Unlicense", _UNLICENSE),
            ("CC0-1.0", "This work is marked with CC0 1.0 Universal."), ("CC0-1.0", "Licensed under CC0 1.0."),
            *bsd_texts(), *gnu_notices(), *creative_commons_notices(), *named_notices(), *_OPENINGS]
