"""Default templates for license detection, labelled with their SPDX identifiers."""

import re
from collections.abc import Iterator
from functools import cache
from importlib import resources
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. Braces mark the required phrases that distinguish it from similar licenses.

    A match must contain every required phrase as a contiguous sequence of words.
    """

    license: str
    form: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "the {MIT} License"),
    ("ISC", "the {ISC} License"),
    ("BSD-2-Clause", "the {BSD 2}-Clause License"),
    ("BSD-3-Clause", "the {BSD 3}-Clause License"),
    ("Apache-2.0", "the {Apache} License, Version {2}.0"),
    ("Apache-2.0", "the {Apache 2}.0 License"),
    ("MPL-2.0", "the {Mozilla} Public License, Version {2}.0"),
    ("EPL-2.0", "the {Eclipse} Public License, Version {2}.0"),
    ("GPL-1.0-or-later", "the {GNU General} Public License"),
    ("GPL-2.0", "the {GNU General} Public License, version {2}"),
    ("GPL-3.0", "the {GNU General} Public License, version {3}"),
    ("LGPL-2.0-or-later", "the {GNU Lesser} General Public License"),
    ("LGPL-2.0", "the {GNU Lesser} General Public License, version {2}"),
    ("LGPL-2.1", "the {GNU Lesser} General Public License, version {2.1}"),
    ("LGPL-3.0", "the {GNU Lesser} General Public License, version {3}"),
    ("AGPL-3.0", "the {GNU Affero} General Public License, version 3"),
    ("GFDL-1.3", "the {GNU} Free {Documentation} License, Version {1.3}"),
    ("CC0-1.0", "{CC0} 1.0"),
    ("Unlicense", "the {Unlicense}"),
]

# Creative Commons license conditions, and the combinations and versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Additional licenses that source files declare with only an SPDX tag.
_TAG_ONLY = ("0BSD", "BSL-1.0", "EPL-1.0", "MIT-0", "MPL-1.1", "Zlib")
# Tags for these licenses can take an "-only" or "-or-later" suffix.
_GNU_VERSIONS = (
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "AGPL-3.0",
    "GFDL-1.3",
)

# Distinguishing titles of the long licenses whose full texts are stored in the ``licenses`` directory.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Standard license texts and file headers, as published for reuse by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is
hereby granted, provided that the above copyright notice and this permission notice {appear} in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must {retain} the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must {reproduce} the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
{{endorse}} or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {%s} Public
License as published by the Free Software Foundation, either version {%s} of the License, or (at your option) any
{later} version."""


def _creative_commons_names() -> Iterator[tuple[str, str]]:
    for code, version in product(_CC_COMBINATIONS, _CC_VERSIONS):
        title = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        title = title if version >= "4" else title.replace("NoDerivatives", "NoDerivs")
        yield f"CC-{code}-{version}", f"{{CC {code} {version}}}"
        yield f"CC-{code}-{version}", f"a Creative Commons {{{title}}} {{{version}}} License"


def _notice_templates() -> Iterator[LicenseTemplate]:
    for (spdx_id, name), verb in product(
        [*_LICENSE_NAMES, *_creative_commons_names()], ("Licensed", "Released")
    ):
        yield LicenseTemplate(spdx_id, "notice", f"{verb} {{under}} {name}")


def _tag_templates() -> Iterator[LicenseTemplate]:
    """Yield SPDX tag templates, each matching only the first license in an expression."""
    named_ids = (
        spdx_id for spdx_id, _ in [*_LICENSE_NAMES, *_creative_commons_names()]
    )
    gnu_ids = map("-".join, product(_GNU_VERSIONS, ("only", "or-later")))
    for spdx_id in dict.fromkeys([*named_ids, *_TAG_ONLY, *gnu_ids]):
        yield LicenseTemplate(spdx_id, "tag", f"{{SPDX-License-Identifier: {spdx_id}}}")


def _url_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for Creative Commons deed URLs, which are often a web page's only license information."""
    yield LicenseTemplate(
        "CC0-1.0", "link", "{creativecommons}.org/publicdomain/{zero}/1.0"
    )
    for code, version in product(_CC_COMBINATIONS, _CC_VERSIONS):
        path = f"{code.lower()}/{version}"
        yield LicenseTemplate(
            f"CC-{code}-{version}",
            "link",
            f"{{creativecommons}}.org/licenses/{{{path}}}",
        )


TEMPLATES = (
    *_notice_templates(),
    *_tag_templates(),
    *_url_templates(),
    LicenseTemplate(
        "LicenseRef-all-rights-reserved", "notice", "{All rights reserved}"
    ),
    LicenseTemplate(
        "Unlicense",
        "header",
        "This is free and {unencumbered} software released into the public domain.",
    ),
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_2),
    LicenseTemplate("BSD-3-Clause", "text", _BSD_3),
    LicenseTemplate("Apache-2.0", "header", _APACHE),
    LicenseTemplate("MPL-2.0", "header", _MPL),
    LicenseTemplate("GPL-2.0-or-later", "header", _GNU % ("GNU General", "2")),
    LicenseTemplate("GPL-3.0-or-later", "header", _GNU % ("GNU General", "3")),
    LicenseTemplate(
        "LGPL-2.1-or-later", "header", _GNU % ("GNU Lesser General", "2.1")
    ),
    LicenseTemplate("LGPL-3.0-or-later", "header", _GNU % ("GNU Lesser General", "3")),
    LicenseTemplate("AGPL-3.0-or-later", "header", _GNU % ("GNU Affero General", "3")),
)


@cache
def full_texts() -> tuple[LicenseTemplate, ...]:
    """Load the full-text templates. A full-text match supersedes the license mentions and sample notices inside it."""

    def load_template(spdx_id: str, title: str) -> LicenseTemplate:
        text = (
            resources.files(__package__)
            .joinpath("licenses", f"{spdx_id}.txt")
            .read_text("utf-8")
        )
        pattern = r"\s+".join(map(re.escape, title.split()))
        return LicenseTemplate(
            spdx_id,
            "text",
            re.sub(pattern, r"{\g<0>}", text, count=1, flags=re.IGNORECASE),
        )

    return tuple(load_template(*entry) for entry in _TITLES.items())
