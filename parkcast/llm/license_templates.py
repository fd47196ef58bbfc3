"""Default licence name and notice templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text of at least two words that identifies the licence `label`.

    A notice may match approximately, but must contain all its `key_phrases`. A template without key
    phrases is a licence name, and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licences.
CORE_NAMES = (
    LicenseTemplate("mit", "mit license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("gpl", "general public license"),
)

# Other names, spellings and SPDX identifiers.
OTHER_NAMES = (
    LicenseTemplate("mit", "MIT licence"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "Apache licence"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "General Public Licence"),
    LicenseTemplate("gpl", "GNU GPL"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("mpl", "SPDX-License-Identifier: MPL"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# The opening sentences of public licences, which identify them even where the name is missing.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied",
        ("required by applicable law", "without warranties or conditions"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("you can redistribute it", "GNU General Public"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ("copy of the MPL",),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = CORE_NAMES + OTHER_NAMES + NOTICES
