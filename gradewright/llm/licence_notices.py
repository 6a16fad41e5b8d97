"""Phrases and notice templates used for licence detection."""

# Maps each phrase to its licence label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, template) pairs for the names and standard notices of common licences. Square brackets mark required key
# phrases: a text that lacks one does not match, however similar it is to the rest of the template.
TEMPLATES = (
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "[Apache License 2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    ("bsd-2-clause", "[BSD 2-Clause] License"),
    ("bsd-3-clause", "[BSD 3-Clause] License"),
    (
        "bsd-3-clause",
        "may be used to [endorse or promote products] derived from this software without specific "
        "[prior written permission]",
    ),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    ("cc-by-4.0", "[CC BY 4.0]"),
    (
        "cc-by-4.0",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    ("cc-by-nc", "under [CC BY-NC]"),
    ("cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "under [CC BY-ND]"),
    ("cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-sa", "under [CC BY-SA]"),
    ("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    ("cc0-1.0", "[CC0 1.0] Universal"),
    ("epl", "under the terms of the [Eclipse Public License]"),
    ("gfdl", "under the terms of the [GNU Free Documentation License]"),
    ("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
    (
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License, or (at your option) any later version",
    ),
    ("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
    (
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License, or (at your option) any later version",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] "
        "is hereby granted",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("mit", "under the [MIT License]"),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    ("reserved", "[All rights reserved]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
