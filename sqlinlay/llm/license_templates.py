"""Default templates for the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. Key phrases must occur in ``text`` and default to all of it."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names that identify a license family regardless of context.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)


def _build_gnu_notice(label: str, name: str, version: str) -> LicenseTemplate:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return LicenseTemplate(label, text, (name, f"version {version}"))


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer."
)

# Standard notices recommended by the license stewards, and their common short forms.
NOTICES = (
    _build_gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _build_gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _build_gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _build_gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _build_gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("Permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate("bsd", _BSD_GRANT, ("source and binary forms", "are permitted")),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
        ("endorse or promote products", "prior written permission"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Creative Commons terms that can be added to Attribution (BY), mapped from code to full name.
_CC_TERM_NAMES = {
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
}
CC_TERMS = tuple(
    LicenseTemplate(f"cc-by-{code}", text)
    for code, name in _CC_TERM_NAMES.items()
    for text in (f"CC BY-{code}", f"Creative Commons Attribution-{name}")
)

# GNU licenses as (short name, full name, current versions).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
GNU_VERSIONS = tuple(
    LicenseTemplate(
        f"{short_name.lower()}-{version}", f"{name}v{version.removesuffix('.0')}"
    )
    for short_name, full_name, versions in _GNU_LICENSES
    for version in versions
    for name in (short_name, f"{short_name} ", f"{full_name} ")
)

# Common SPDX identifiers. Variants with an "-only" or "-or-later" suffix also match.
_SPDX_IDS = (
    "0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 "
    "ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib"
).split()
SPDX_TAGS = tuple(
    LicenseTemplate(name.lower(), f"SPDX-License-Identifier: {name}")
    for name in _SPDX_IDS
)

TEMPLATES = FAMILY_NAMES + NOTICES + CC_TERMS + GNU_VERSIONS + SPDX_TAGS
