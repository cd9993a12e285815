"""License templates: one-line notices, standard headers and full texts.

Licenses are named by their SPDX identifiers. Long license texts are stored verbatim in
`license_texts`.
"""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. A matching passage must contain every word in `key`."""

    license: str
    text: str
    key: str = ""


# Only a reservation of rights, which often precedes the actual license grant.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Matches the end of a long license's terms. Copies often omit the appendix that follows.
_APPENDIX_PATTERN = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|\s+ADDENDUM: How to use"
)

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "Text is available under",
    "This work is licensed under",
    "This project is licensed under",
)

# Each license's names in notices, mapped to keywords that distinguish it from similar licenses.
_LICENSE_NAMES = {
    "MIT": {"the MIT License": "MIT"},
    "ISC": {"the ISC License": "ISC"},
    "BSD-2-Clause": {"the BSD 2-Clause License": "BSD 2"},
    "BSD-3-Clause": {"the BSD 3-Clause License": "BSD 3"},
    "Apache-2.0": {
        "the Apache License, Version 2.0": "Apache 2",
        "Apache 2.0": "Apache 2",
    },
    "MPL-2.0": {"the Mozilla Public License, version 2.0": "Mozilla 2"},
    "EPL-2.0": {"the Eclipse Public License, version 2.0": "Eclipse 2"},
    "CC0-1.0": {"CC0 1.0": "CC0"},
}

# GNU license names and versions, keyed by SPDX identifier.
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Full Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard license headers and texts, as published.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""


def common_templates() -> list[LicenseTemplate]:
    """Return templates for common license notices, headers and texts, and "all rights reserved"."""
    license_names = dict(_LICENSE_NAMES)
    templates = [
        LicenseTemplate(RIGHTS_RESERVED, "All rights reserved."),
        LicenseTemplate("MIT", MIT_TEXT),
        LicenseTemplate("ISC", ISC_TEXT),
        LicenseTemplate("BSD-2-Clause", _BSD_TEXT.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE), "endorse"
        ),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache 2"),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2"),
    ]
    for full_template in read_templates(Path(__file__).with_name("license_texts")):
        terms = _APPENDIX_PATTERN.split(full_template.text)[0]
        templates.extend(
            dict.fromkeys([full_template, full_template._replace(text=terms)])
        )
    for spdx_id, (name, version) in _GNU.items():
        keywords = f"GNU {name} {version}"
        license_names[spdx_id] = {
            f"the GNU {name} Public License, version {version}": keywords
        }
        templates.append(
            LicenseTemplate(
                spdx_id, _GNU_HEADER.format(name=name, version=version), keywords
            )
        )
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            license_names[f"CC-{short_name}-{version}"] = {
                f"CC {short_name} {version}": f"CC {short_name} {version}",
                f"a Creative Commons {full_name} {version} {scope} License": f"{full_name} {version}",
            }
    for spdx_id, aliases in license_names.items():
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        )
        for name, keywords in aliases.items():
            templates.extend(
                LicenseTemplate(spdx_id, f"{prefix} {name}", keywords)
                for prefix in _NOTICE_PREFIXES
            )
    return templates


def read_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Load long license texts from a local directory, one template per `<license>.txt` file."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [
        LicenseTemplate(path.stem, path.read_text(encoding="utf-8").strip())
        for path in paths
    ]
