"""Templates of common licence notices, used to train the licence family classifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's names as written in prose, its SPDX ids and its standard passages."""

    names: tuple[str, ...]
    spdx_ids: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Common statements that grant a licence by name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {}.",
)

# Phrases that indicate a licence is being granted rather than just mentioned.
GRANT_PHRASES = (
    "licensed under",
    "licenced under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "provided under",
    "shared under",
    "used under",
    "terms of",
    "subject to",
    "governed by",
    "license identifier",
)

# Words that negate a grant phrase when they precede it.
NEGATIONS = ("not", "never", "no longer")

# Templates that mention a licence without granting it.
MENTION_TEMPLATES = (
    "{}",
    "These terms are compatible with {}.",
    "It complements {}, which is designed for free software.",
    "Choose a free software license, such as {}.",
    "The talk compared {} with other licenses.",
    "What is the difference between this and {}?",
)

# Hard negatives: sentences that use licence vocabulary but are not notices.
BACKGROUND_SENTENCES = (
    "You need a valid driving license and proof of insurance to rent a car.",
    "The restaurant is licensed to sell alcohol under the local liquor act.",
    "The prisoner was released under the terms of a general amnesty.",
    "All seats are reserved, and the public may not enter without permission.",
    "They studied at MIT and later worked on the Apache web server, version 2.",
    "This work is part of a creative writing course on human rights.",
    "The new version of the software is available free of charge.",
    "This paragraph is not a notice, and the file does not say who may use it.",
    "Copyright law protects a work for many years after the death of its author.",
)


def _creative_commons_family(code: str, terms: str) -> LicenceFamily:
    versions = ("3.0", "4.0")
    names = [f"CC {code} {version}" for version in versions]
    names += [
        f"a Creative Commons {terms} {v} License" for v in ("3.0", "4.0 International")
    ]
    return LicenceFamily(
        tuple(names), tuple(f"CC-{code}-{version}" for version in versions)
    )


def _gnu_family(
    code: str, name: str, versions: dict[str, str], *extra_passages: str
) -> LicenceFamily:
    names = [
        f"the {name}",
        f"the {code}",
        *(f"the {name}, version {v}" for v in versions),
    ]
    passages = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {name} as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version.",
        f"You should have received a copy of the {name} along with this program.",
        *(f"{name} Version {version}, {date}" for version, date in versions.items()),
        *extra_passages,
    )
    return LicenceFamily(
        tuple(names), tuple(f"{code}-{float(v)}" for v in versions), passages
    )


# Public licences, using the official text published by their stewards.
FAMILIES = {
    "MIT": LicenceFamily(
        ("the MIT License",),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software.",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "the Apache License",
            "the Apache License, Version 2.0",
            "the Apache 2.0 license",
        ),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under"
            ' the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF'
            " ANY KIND, either express or implied.",
        ),
    ),
    "BSD": LicenceFamily(
        ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
    ),
    "MPL": LicenceFamily(
        ("the Mozilla Public License", "the Mozilla Public License 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
            ' "License"); you may not use this file except in compliance with the License.',
        ),
    ),
    "GPL": _gnu_family(
        "GPL",
        "GNU General Public License",
        {"2": "June 1991", "3": "29 June 2007"},
        "The GNU General Public License is a free, copyleft license for software and other kinds of"
        " works.",
    ),
    "LGPL": _gnu_family(
        "LGPL",
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3": "29 June 2007"},
        # The first version of the LGPL was named "Library" rather than "Lesser".
        "GNU Library General Public License Version 2, June 1991",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Library General Public License as published by the Free Software Foundation;"
        " either version 2 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Library General Public License along with this"
        " library.",
    ),
    "AGPL": _gnu_family(
        "AGPL", "GNU Affero General Public License", {"3": "19 November 2007"}
    ),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0 Universal", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,"
            " abandons, and surrenders all of Affirmer's Copyright and Related Rights.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (),
        (
            "All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}


def standard_templates() -> dict[str, list[str]]:
    """Return all notice templates, keyed by licence family."""
    return {
        family: [
            *(
                statement.format(name)
                for name in names
                for statement in STATEMENT_TEMPLATES
            ),
            *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
            *passages,
        ]
        for family, (names, spdx_ids, passages) in FAMILIES.items()
    }
