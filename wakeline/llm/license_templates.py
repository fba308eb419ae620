"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """The standard text of a license notice and the `key_phrases` that every match must contain, even if reworded.

    A template without key phrases is just a license name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_SPDX_LABELS = (
    *"mit apache-2.0 bsd isc mpl-2.0 unlicense".split(),
    *(label for label, _, _ in _GNU_LICENSES),
    *(f"cc-{code.lower()}-4.0" for code, _ in _CREATIVE_COMMONS),
)

# License family names, the opening text of each license's standard notice, and SPDX identifier lines.
TEMPLATES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved.", ("all rights reserved",)),
    *(
        Template(
            label,
            notice_format.format(name=name, version=version),
            (f"GNU {name}", f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
        for notice_format in (_GNU_NOTICE, "under the GNU {name}, version {version}")
    ),
    *(
        Template(
            f"cc-{code.lower()}-4.0", f"licensed under {name} 4.0", (f"{name} 4.0",)
        )
        for code, terms in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
    *(
        Template(label, line, (line,))
        for label in _SPDX_LABELS
        for line in [f"SPDX-License-Identifier: {label}"]
    ),
)
