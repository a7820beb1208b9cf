"""Phrases and templates used to detect license notices."""

# Exact phrases: a label is assigned wherever the phrase's words appear consecutively.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Common names of each license and the opening words of its standard notice.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License",),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": ("Apache License, Version 2", "SPDX-License-Identifier: Apache-2.0"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution License"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": (
        "CC BY-ND 4.0 International",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0 Universal", "CC0 Public Domain Dedication"),
    "gpl": ("GNU General Public License",),
    "gpl-2": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

# Specific licenses whose names contain the words of more general ones. A match suppresses the listed labels.
LICENSE_OVERRIDES = {
    "agpl": ("gpl", "gpl-2", "gpl-3"),
    "cc-by-nc": ("cc-by",),
    "cc-by-nd": ("cc-by",),
    "cc-by-sa": ("cc-by",),
    "gpl-2": ("gpl",),
    "gpl-3": ("gpl",),
    "lgpl": ("gpl", "gpl-2", "gpl-3"),
}
