"""Templates for common public license texts and notices, in the markup used by `licenses`."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a license. Several templates may share a label."""

    name: str
    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";match="{"|".join(phrases)}">>'


_ANY_HOLDER = '<<var;name="holder";match=".+">>'
_GRANT_CLAUSE = f"""{_one_of("licensed", "released", "distributed", "available")} under
    {_optional("the terms of")} {_optional("the")}"""

# The shortest phrases that identify a license.
PHRASES = (
    Template("mit phrase", "mit", "under the MIT license"),
    Template("apache-2 phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

_SOFTWARE = _one_of("software", "materials")
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and {_optional("or")} associated documentation files (the "{_SOFTWARE}"), to deal in
    the {_SOFTWARE} without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to
    permit persons to whom the {_SOFTWARE} {_one_of("is", "are")} furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}."""

_ISC = f"""Permission to use, copy, modify, and {_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: {_optional("1.")}
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_ANY_HOLDER} nor the names of
    {_optional("its")} contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""
_BSD_DISCLAIMER = f'This software is provided by {_ANY_HOLDER} "as is"'

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License."""

_MOZILLA = f"""This Source Code {_optional("Form")} is subject to the terms of the Mozilla Public
    License, {_one_of("v", "version")} 2.0."""

# Short SPDX identifiers used to declare each license in source files.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}


def _spdx_template(label: str, identifier: str) -> Template:
    """Build a template for an SPDX identifier, alone or as the second license in an expression."""
    prefix = f"""{_one_of(*(spdx_id.replace(".", " ") for spdx_id in _SPDX_IDENTIFIERS.values()))}
        {_optional(_one_of("only", "or later"))} {_one_of("OR", "AND")}"""
    markup = f"SPDX-License-Identifier: {_optional(prefix)} {identifier}"
    return Template(f"{label} tag", label, markup)


def _gnu_templates(label: str, variant: str, version: str) -> tuple[Template, Template]:
    title = f"GNU {variant} General Public License"
    version_clause = f"{_one_of('version', 'v')} {version}"
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the
        {title} as published by the Free Software Foundation, {_optional("either")} {version_clause}"""
    return (
        Template(
            f"{label} notice", label, f"{_GRANT_CLAUSE} {title}, {version_clause}"
        ),
        Template(f"{label} header", label, header),
    )


def _creative_commons_template(label: str, terms: str) -> Template:
    names = _one_of(label, f"Creative Commons Attribution {terms}")
    versions = _one_of("1 0", "2 0", "2 5", "3 0", "4 0")
    return Template(
        f"{label} notice", label, f"{names} {_optional('License')} {versions}"
    )


TEMPLATES = (
    *PHRASES,
    Template("mit text", "mit", _MIT),
    Template(
        "mit notice", "mit", f"{_GRANT_CLAUSE} MIT {_one_of('license', 'licence')}"
    ),
    Template("isc text", "isc", _ISC),
    Template("bsd-2 text", "bsd-2", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3 text", "bsd-3", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    Template("apache-2 header", "apache-2", _APACHE),
    Template("mpl-2 header", "mpl-2", _MOZILLA),
    *_gnu_templates("gpl-2", "", "2"),
    *_gnu_templates("gpl-3", "", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser", "2.1"),
    *_gnu_templates("lgpl-3", "Lesser", "3"),
    *_gnu_templates("agpl-3", "Affero", "3"),
    _creative_commons_template("cc-by", ""),
    _creative_commons_template("cc-by-sa", "ShareAlike"),
    _creative_commons_template("cc-by-nd", "NoDerivatives"),
    _creative_commons_template("cc-by-nc", "NonCommercial"),
    _creative_commons_template("cc-by-nc-sa", "NonCommercial-ShareAlike"),
    _creative_commons_template("cc-by-nc-nd", "NonCommercial-NoDerivatives"),
    Template("cc0 notice", "cc0", f"CC0 1.0 {_optional('Universal')}"),
    Template(
        "unlicense text",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        _spdx_template(label, identifier)
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
    Template("reservation", "all-rights-reserved", "All rights reserved."),
)
