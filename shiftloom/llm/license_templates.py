"""Licence declaration templates, grouped by licence family."""

# Per family: common one-line declarations, the SPDX tag, and an excerpt from the licence notice.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "This file is proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Declarations with a licence name placeholder, filled with other words to train the "unknown" class.
GENERIC_DECLARATIONS = (
    "Released under the {} License.",
    "Released under the {}.",
    "Licensed under {} 4.0.",
    "Licensed under the {} License, Version 2.0.",
    "Distributed under the {} 1.0 license.",
    "This work is licensed under the {} Public License, version 3.",
    "This project is licensed under the terms of the {} license.",
    "SPDX-License-Identifier: {}",
)

# Negative examples: text that uses licensing terms without declaring a licence.
NON_LICENSE_MENTIONS = (
    "She studied at MIT and later taught there.",
    "The Apache server was upgraded to version 2.0 last night.",
    "The general public was not told about the new version.",
    "He lost his driving license and was released under supervision.",
    "All seats are reserved, and the rights of passengers are posted by the door.",
    "The GNU compiler runs on BSD and on most other systems.",
    "This work is part of a project that the foundation published in 2004.",
    "Only licensed electricians may work under the terms of this contract.",
    "The source code of this program is in the library.",
    "A creative use of the commons is a matter of public debate in this domain.",
)

# Groups of words that are interchangeable in licence declarations.
SYNONYMS = (
    ("released", "licensed", "distributed", "available", "provided", "published"),
    ("license", "licence"),
    ("work", "project", "program", "software", "code", "file", "content", "text"),
)
