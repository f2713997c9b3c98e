"""Default phrases and templates for license scans."""

from typing import NamedTuple


class LabeledText(NamedTuple):
    """A text to match and the label assigned to documents that contain it."""

    label: str
    text: str


# Phrases that must match word for word.
PHRASES = (
    LabeledText("cc-by", "CC BY"),
    LabeledText("gpl", "General Public License"),
    LabeledText("reserved", "All rights reserved"),
)

# Names and standard notices of common licenses. Templates that distinguish versions or variants are short enough that
# the default threshold requires all of their bigrams to match.
TEMPLATES = (
    LabeledText("agpl", "GNU Affero General Public License"),
    LabeledText("apache-2.0", "Apache License, Version 2.0"),
    LabeledText("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LabeledText("apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    LabeledText("bsd", "SPDX-License-Identifier: BSD"),
    LabeledText(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LabeledText("cc-by", "Creative Commons Attribution"),
    LabeledText("cc-by-nc", "CC BY-NC"),
    LabeledText("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LabeledText("cc-by-nd", "CC BY-ND"),
    LabeledText("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LabeledText("cc-by-sa", "CC BY-SA"),
    LabeledText("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LabeledText("cc0", "CC0 1.0 Universal"),
    LabeledText(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LabeledText("gpl-2.0", "GNU General Public License, version 2"),
    LabeledText("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LabeledText("gpl-3.0", "GNU General Public License, version 3"),
    LabeledText("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LabeledText(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LabeledText("lgpl", "GNU Lesser General Public License"),
    LabeledText("mit", "under the MIT License"),
    LabeledText("mit", "SPDX-License-Identifier: MIT"),
    LabeledText(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LabeledText(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LabeledText("reserved", "All rights reserved"),
    LabeledText(
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
    ),
    LabeledText(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
