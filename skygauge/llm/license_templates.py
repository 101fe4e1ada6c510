"""Text templates used to detect licence families."""

# Names and aliases by licence family. Each is substituted into every entry of GRANT_TEMPLATES.
LICENSE_NAMES = {
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "BSD": [
        "the BSD License",
        "the 3-Clause BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "CC-BY": [
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 3.0",
        "CC BY 4.0",
    ],
    "CC-BY-NC": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ],
    "GPL": [
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "MIT": ["the MIT License", "the Expat License", "MIT"],
    "MPL": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0", "the Unlicense"],
}

# Common licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "SPDX-License-Identifier: {}",
]

# Standard notices and characteristic sentences of the licence texts.
NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation."
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met."
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation."
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation."
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction."
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
}

# Negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = [
    "She studied at MIT and later taught there.",
    "The Apache helicopter landed under heavy cloud.",
    "A gnu is a large antelope.",
    "He was released under the terms of his parole.",
    "The bar is licensed under the city's new rules.",
    "You need a license to drive on a public road.",
    "The general public was not told of the work.",
    "All seats are reserved and all tickets are sold.",
    "They fought for the rights of all workers.",
    "The commons was a creative place, and attribution of ideas was rare.",
    "Version 2.0 of the program was released in May, and version 3 is available now.",
    "Please cc the team by 4 and say that the file is free of charge.",
    "The domain was registered by a public library.",
    "Mozilla published a new version of its software.",
    "The server runs BSD, and the source code is distributed over several files.",
    "The talks were confidential and no part of them may be reported.",
]


def templates_by_family() -> dict[str, list[str]]:
    """Return all built-in notice templates, keyed by licence family."""
    return {
        family: [
            grant.format(name)
            for name in LICENSE_NAMES.get(family, [])
            for grant in GRANT_TEMPLATES
        ]
        + NOTICES.get(family, [])
        for family in sorted(LICENSE_NAMES | NOTICES)
    }
