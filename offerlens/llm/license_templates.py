"""Name and notice templates for common licenses. Scans also accept custom template tables, e.g. full license texts."""

# "All rights reserved" does not identify a license, so it applies only when nothing else matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The standard GNU file header, parameterized by license name and version.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published "
    "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."
)
# GNU license names and versions, with the release date from the title of each full text.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
    "LGPL": (
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3.0": "29 June 2007"},
    ),
    "AGPL": ("GNU Affero General Public License", {"3.0": "19 November 2007"}),
}
# Creative Commons license conditions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
# BSD 2-Clause license conditions.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Names and opening text of other licenses, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License. Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Return (license identifier, template text) pairs. Each identifier is also included as its own template."""
    templates = dict(_LICENSE_TEXTS)
    for short_name, (name, versions) in _GNU_LICENSES.items():
        templates[short_name] = [name]
        for version, date in versions.items():
            title = f"{name}, version {version}"
            templates[f"{short_name}-{version}"] = [
                title,
                f"{title}, {date}",
                _GNU_NOTICE.format(name, version),
            ]
    for terms in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            templates[f"CC-{terms}-{version}"] = [f"Creative Commons {name} {version}"]
    return [
        (identifier, text)
        for identifier, texts in templates.items()
        for text in [identifier, *texts]
    ]
