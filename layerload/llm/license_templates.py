"""Standard notice templates for common licences, labelled with SPDX identifiers where available."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. Templates in a ``family`` are so similar that a notice gets only its best match."""

    license: str
    family: str
    text: str


# GNU licences as (identifier, title, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "Licensed under the GNU {title}, version {version}.",
    "you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version.",
)

# Creative Commons licences as (code, title).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_WORDINGS = (
    "Licensed under CC {code} 4.0.",
    "Creative Commons {title} 4.0 International License",
)

_BSD_PREAMBLE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer."
)

TEMPLATES = (
    Template("All-Rights-Reserved", "reserved", "All rights reserved."),
    Template("MIT", "MIT", "Released under the MIT License."),
    Template("MIT", "MIT", "Licensed under the MIT License."),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    Template("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."),
    Template("BSD", "BSD", _BSD_PREAMBLE),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        Template(name, "GNU", wording.format(title=title, version=version))
        for name, title, version in _GNU_LICENSES
        for wording in _GNU_WORDINGS
    ),
    *(
        Template(f"CC-{code}-4.0", "CC", wording.format(code=code, title=title))
        for code, title in _CREATIVE_COMMONS
        for wording in _CREATIVE_COMMONS_WORDINGS
    ),
)
