"""Common license notice texts used for license detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text and its license, named by SPDX identifier where one exists."""

    license: str
    text: str


# Excerpts from license texts and from the notices recommended by their stewards.
_LICENSE_PASSAGES = [
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice(
        "Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Notice(
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice(
        "CC0-1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
]

# License names as they appear after "licensed under", "released under" or "distributed under".
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
}
_VERBS = ("Licensed", "Released", "Distributed")

# GNU license identifiers mapped to (title, version).
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = (
    *_LICENSE_PASSAGES,
    *[
        Notice(license, f"{verb} under {name}")
        for license, name in _LICENSE_NAMES.items()
        for verb in _VERBS
    ],
    *[
        Notice(license, f"the {title}, version {version}")
        for license, (title, version) in _GNU_LICENSES.items()
    ],
    *[
        Notice(
            license,
            f"the {title} as published by the Free Software Foundation, either version {version} of",
        )
        for license, (title, version) in _GNU_LICENSES.items()
    ],
    *[
        Notice(f"CC-{code}-4.0", f"CC {code} 4.0")
        for code in _CREATIVE_COMMONS_LICENSES
    ],
    *[
        Notice(f"CC-{code}-4.0", f"Creative Commons {terms} 4.0 International")
        for code, terms in _CREATIVE_COMMONS_LICENSES.items()
    ],
)
