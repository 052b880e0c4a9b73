"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage to match and its license label. An `exact` template matches only the same contiguous word sequence."""

    label: str
    text: str
    exact: bool = False


# Phrases that identify a license family anywhere in a document.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
    LicenseTemplate("reserved", "All rights reserved", exact=True),
)

# Names and standard notices of common public licenses.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("mit", "under the MIT License", exact=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
