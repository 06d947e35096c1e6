"""Reference texts of common licenses and license notices, by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """Reference text used to detect a license.

    `required` holds any words of `text` that distinguish it from similar licenses. The first word should be rare.
    `openings` are prefixes of `text` that are sufficient to identify the license.
    """

    license: str
    category: str
    required: str
    text: str
    openings: tuple[str, ...] = ()


def _full_license_template(
    license: str, required: str, grant: str, warranty: str, liability: str
) -> LicenseTemplate:
    return LicenseTemplate(
        license,
        PERMISSIVE,
        required,
        f"{grant} {warranty} {liability}",
        (grant, f"{grant} {warranty}"),
    )


# Full license texts without copyright lines: the grant and its conditions, then the warranty and liability disclaimers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_MIT_LIABILITY = """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
_ISC_LIABILITY = """IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_LIABILITY = """IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# MIT-0 and 0BSD are separate licenses that share the MIT and ISC texts, minus the conditions.
_MIT_0 = _MIT.partition(", subject to")[0]
_BSD_0 = _ISC.partition(", provided that")[0]

# Standard notices that reference a license published elsewhere.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
published by the Free Software Foundation, either version {version} of the License"""

# The identifier, name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# The short name, long name and category of each Creative Commons license.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

TEMPLATES = (
    _full_license_template("MIT", "", _MIT, _MIT_WARRANTY, _MIT_LIABILITY),
    LicenseTemplate("MIT", PERMISSIVE, "MIT License", "under the MIT License"),
    _full_license_template("ISC", "", _ISC, _ISC_WARRANTY, _ISC_LIABILITY),
    LicenseTemplate(
        "MIT-0", PERMISSIVE, "", f"{_MIT_0}. {_MIT_WARRANTY} {_MIT_LIABILITY}"
    ),
    # The disclaimers make up most of this text, so require a word from the grant.
    LicenseTemplate(
        "0BSD", PERMISSIVE, "fee", f"{_BSD_0}. {_ISC_WARRANTY} {_ISC_LIABILITY}"
    ),
    _full_license_template(
        "BSD-2-Clause", "reproduce", _BSD_2, _BSD_WARRANTY, _BSD_LIABILITY
    ),
    _full_license_template(
        "BSD-3-Clause", "endorse", _BSD_3, _BSD_WARRANTY, _BSD_LIABILITY
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache 2", _APACHE),
    LicenseTemplate(
        "Apache-2.0", PERMISSIVE, "Apache 2", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Unlicense", PERMISSIVE, "unencumbered", _UNLICENSE),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0", "under CC0 1.0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla 2", _MOZILLA),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(
            license,
            COPYLEFT,
            f"GNU {name} {version}",
            notice.format(name=name, version=version),
        )
        for license, name, version in _GNU_LICENSES
        for notice in (_GNU, "under the GNU {name} Public License, version {version}")
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0", category, f"{name} 4", f"under {name} 4.0"
        )
        for short_name, long_name, category in _CREATIVE_COMMONS
        for name in (f"CC {short_name}", f"Creative Commons {long_name}")
    ),
)
