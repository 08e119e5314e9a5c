"""Common licence names and notice templates used for licence detection."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A licence notice template.

    Notices in the same ``family`` differ by only a few words, so only the best match in each block is used.
    """

    label: str
    family: str
    text: str


# Licence names that are matched as exact phrases, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The standard headers and opening sentences of common public licences.
NOTICES = (
    LicenseNotice("mit", "mit", "Released under the MIT License"),
    LicenseNotice(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    LicenseNotice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice("gpl", "gnu", "licensed under the GNU General Public License"),
    LicenseNotice(
        "gpl",
        "gnu",
        "under the terms of the GNU General Public License as published by the Free Software",
    ),
    LicenseNotice(
        "lgpl", "gnu", "licensed under the GNU Lesser General Public License"
    ),
    LicenseNotice(
        "lgpl",
        "gnu",
        "under the terms of the GNU Lesser General Public License as published by the Free Software",
    ),
    LicenseNotice(
        "agpl", "gnu", "licensed under the GNU Affero General Public License"
    ),
    LicenseNotice(
        "agpl",
        "gnu",
        "under the terms of the GNU Affero General Public License as published by the Free Software",
    ),
    LicenseNotice(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    ),
    LicenseNotice(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseNotice(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseNotice(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseNotice("cc-by", "cc", "Licensed under CC BY 4.0"),
    LicenseNotice(
        "cc-by", "cc", "Creative Commons Attribution 4.0 International License"
    ),
    LicenseNotice("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0"),
    LicenseNotice(
        "cc-by-sa",
        "cc",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    LicenseNotice("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0"),
    LicenseNotice(
        "cc-by-nd",
        "cc",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    LicenseNotice("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0"),
    LicenseNotice(
        "cc-by-nc",
        "cc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseNotice("cc-by-nc-sa", "cc", "Licensed under CC BY-NC-SA 4.0"),
    LicenseNotice("cc-by-nc-nd", "cc", "Licensed under CC BY-NC-ND 4.0"),
    LicenseNotice("all-rights-reserved", "reserved", "All rights reserved"),
)
