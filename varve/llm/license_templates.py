"""Default phrases and templates for license detection."""

# License names mapped to labels. A name matches wherever its words appear consecutively in a text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Excerpts from the public license texts and their recommended notices, keyed by label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS, without warranties or conditions of any kind",
    ],
    "bsd": [
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": [
        "CC0 1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ],
    "gpl": [
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "mpl": [
        "Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
