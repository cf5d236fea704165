"""Default notice templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its ``label``. Square brackets mark the required key phrases."""

    name: str
    label: str
    text: str


# Name-only templates for the three most common license families.
NAME_TEMPLATES = (
    LicenseTemplate("mit name", "mit", "[MIT License]"),
    LicenseTemplate("apache name", "apache", "[Apache License]"),
    LicenseTemplate("gpl name", "gpl", "[General Public License]"),
)

# Standard notices and opening clauses, in their official wording.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseTemplate(
        "apache 2.0 notice",
        "apache-2.0",
        "Licensed under the [Apache License, Version 2.0]",
    ),
    LicenseTemplate(
        "gpl 2 notice", "gpl-2.0", "the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl 3 notice", "gpl-3.0", "the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl 2 header",
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl 3 header",
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("lgpl notice", "lgpl", "the GNU [Lesser General Public License]"),
    LicenseTemplate("agpl notice", "agpl", "the GNU [Affero General Public License]"),
    LicenseTemplate("mpl notice", "mpl", "the terms of the [Mozilla Public License]"),
    LicenseTemplate("epl notice", "epl", "the terms of the [Eclipse Public License]"),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "unlicense grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0 notice", "cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("cc by code", "cc-by", "under [CC BY 4.0]"),
    LicenseTemplate(
        "cc by name", "cc-by", "[Creative Commons Attribution 4.0] International"
    ),
    LicenseTemplate("cc by-sa code", "cc-by-sa", "under [CC BY-SA]"),
    LicenseTemplate(
        "cc by-sa name", "cc-by-sa", "[Creative Commons Attribution-ShareAlike]"
    ),
    LicenseTemplate("cc by-nc code", "cc-by-nc", "under [CC BY-NC]"),
    LicenseTemplate(
        "cc by-nc name", "cc-by-nc", "[Creative Commons Attribution-NonCommercial]"
    ),
    LicenseTemplate("reserved rights", "all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
