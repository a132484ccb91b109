"""License statement templates by family, and hard negatives that belong to none of the known families."""

UNKNOWN = "unknown"

# Aliases for each license family, with and without versions; the last is its SPDX identifier.
LICENSE_NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "3-clause BSD license",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY",
        "CC BY 3.0",
        "CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND",
        "CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA",
        "CC-BY-SA-4.0",
    ),
    "EPL": ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0"),
    "GFDL": (
        "GNU Free Documentation License",
        "GNU Free Documentation License, Version 1.3",
        "GFDL-1.3",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "ISC": ("ISC License", "ISC"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
    ),
    "MIT": ("MIT License", "MIT Licence", "Expat License", "MIT"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "Unlicense",
        "CC0",
        "CC0-1.0",
    ),
}
PHRASES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
)

# Standard notices and characteristic clauses published by the license stewards.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
NOTICES = {
    "AGPL": (_GNU_NOTICE.format("GNU Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ),
    "GPL": (_GNU_NOTICE.format("GNU General Public License"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (_GNU_NOTICE.format("GNU Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the owner. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work.",
    ),
}

# Hard negatives: fictitious licenses, and ordinary sentences that contain license vocabulary.
_OTHER_NAMES = (
    "Acme Evaluation License",
    "Example Community License, Version 2.0",
    "Sample Public License",
    "XYZ-1.0",
)
HARD_NEGATIVES = (
    *(phrase.format(name) for phrase in PHRASES for name in _OTHER_NAMES),
    "You need a license to drive, and you may not use this road without one.",
    "The general public is free to visit the foundation at any later date.",
    "Researchers at MIT released a study of free software under the terms of a grant.",
    "The Apache helicopter, version 2, was released under guard.",
    "All seats are reserved, and all rights of way are marked.",
    "The creative work of the Commons was distributed by post, with a cc to the author.",
    "Mozilla released version 3 of the program; the source code runs on GNU systems and on BSD.",
    "Permission is granted to any person who watches the eclipse from this public domain of the crown.",
    "The doctor is licensed under the law of the state. This work is available in the library.",
)

TEMPLATES = (
    *(
        (family, phrase.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for phrase in PHRASES
    ),
    *((family, notice) for family, notices in NOTICES.items() for notice in notices),
)
