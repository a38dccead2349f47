"""Text templates for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text variant. A match must include the `required` keywords that identify it."""

    license: str
    kind: str
    text: str
    required: str = ""


# The published terms of short permissive licenses, without their disclaimers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# Standard per-file headers for longer licenses.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {family} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons license codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names used in one-line notices, as (identifier, name, required keywords).
_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    *(
        (
            name,
            f"the GNU {family} Public License, version {version}",
            f"GNU {family} {version}",
        )
        for name, (family, version) in _GNU_LICENSES.items()
    ),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    *(
        (f"CC-{code}-4.0", f"CC {code} 4.0", f"CC {code} 4")
        for code in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"a Creative Commons {terms} 4.0 International License",
            f"{terms} 4",
        )
        for code, terms in _CREATIVE_COMMONS.items()
    ),
)

TEMPLATES = (
    Template("MIT", "terms", _MIT),
    Template("ISC", "terms", _ISC),
    Template("BSD-2-Clause", "terms", _BSD_2),
    Template("BSD-3-Clause", "terms", _BSD_3, "endorse"),
    Template("Unlicense", "terms", _UNLICENSE),
    Template("Apache-2.0", "header", _APACHE, "Apache"),
    Template("MPL-2.0", "header", _MPL, "Mozilla"),
    *(
        Template(
            name,
            "header",
            _GNU.format(family=family, version=version),
            f"{family} {version}",
        )
        for name, (family, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(identifier, "notice", f"{verb} under {name}", required)
        for identifier, name, required in _NAMES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    Template(
        "LicenseRef-Reserved", "notice", "All rights reserved", "all rights reserved"
    ),
)
