"""Default templates for detecting licence mentions and notices.

A template is the published text of a notice. Its key phrases, in braces, must match word for word;
the remaining words only raise the score. Labels are lower-case SPDX identifiers where available.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its label. A ``mention`` is reported even if a longer match contains it.

    A ``tag`` is followed by an SPDX expression and produces one match per licence in that expression.
    """

    label: str
    text: str
    mention: bool = False
    tag: bool = False


MENTIONS = (
    Template("cc-by", "{CC BY}", mention=True),
    Template("gpl", "{General Public License}", mention=True),
    Template("reserved", "{All rights reserved}", mention=True),
)

# GNU licences as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licences as (abbreviation, name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_NOTICES = (
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), {to deal in the Software without restriction}',
    ),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    Template(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}"
    ),
    Template("bsd-2-clause", "Licensed under the {BSD 2-Clause} License"),
    Template("bsd-3-clause", "Licensed under the {BSD 3-Clause} License"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose with or without fee} "
        "is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    *(
        Template(label, f"licensed under the {{{name}}}, {{version {version}}}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"under the terms of the {{{name}}} as published by the Free Software Foundation, "
            f"either {{version {version}}} of the License",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"cc-{code.lower()}", f"Licensed under {{CC {code}}} 4.0")
        for code, _ in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"cc-{code.lower()}",
            f"licensed under a {{Creative Commons {name}}} 4.0 International License",
        )
        for code, name in _CREATIVE_COMMONS
    ),
)

TEMPLATES = (
    *MENTIONS,
    *_NOTICES,
    Template("spdx", "{SPDX-License-Identifier}:", tag=True),
)
