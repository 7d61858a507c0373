"""Templates for well-known license names, notices and texts. See `licenses` for the markup syntax."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern. `kind` is ``phrase`` (a mention), ``notice`` (applies a license) or ``text`` (its terms)."""

    label: str
    kind: str
    markup: str


def _optional(words: str) -> str:
    return f"<<beginOptional>>{words}<<endOptional>>"


_LICENSE = '<<var;name="license";match="license|licence">>'
_LICENSED_UNDER = f"""<<var;name="verb";match="licensed|licenced|released|distributed|available|published">> under
    {_optional("the terms of")} {_optional('<<var;name="article";match="the|a|an">>')}"""
_HOLDER = '<<var;name="holder";words="1-12">>'
_VERSION = '<<var;name="version";words="1-2">>'


def _creative_commons_templates(*conditions: str) -> list[Template]:
    long_names = {
        "nc": "noncommercial|non commercial",
        "sa": "sharealike|share alike",
        "nd": "noderivatives|noderivs",
    }
    terms = " ".join(
        f'<<var;name="condition";match="{code}|{long_names[code]}">>'
        for code in conditions
    )
    label = "-".join(["cc-by", *conditions])
    return [
        Template(label, "notice", f"{name} {terms}")
        for name in ("CC BY", "Creative Commons Attribution")
    ]


def _gnu_templates(label: str, variant: str = "") -> list[Template]:
    name = f"GNU {variant} General Public {_LICENSE}"
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the {name}
        {_optional(f"version {_VERSION}")} as published by the Free Software Foundation
        {_optional(f"either version {_VERSION} of the License, or (at your option) any later version")}"""
    return [
        Template(label, "notice", f"{_LICENSED_UNDER} {name}"),
        Template(label, "notice", header),
    ]


# The wording below is quoted from the licenses.
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    <<var;name="spelling";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
    IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

_APACHE_TERMS = """(the "License"); you may not use this file except in compliance with the License"""

TEMPLATES = (
    Template("cc-by", "phrase", "cc by"),
    Template("gpl", "phrase", "general public license"),
    Template("reserved", "phrase", "all rights reserved"),
    Template("cc-by", "notice", f"{_LICENSED_UNDER} Creative Commons Attribution"),
    *_creative_commons_templates("sa"),
    *_creative_commons_templates("nd"),
    *_creative_commons_templates("nc"),
    *_creative_commons_templates("nc", "sa"),
    *_creative_commons_templates("nc", "nd"),
    Template("cc0", "notice", f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0"),
    *_gnu_templates("gpl"),
    *_gnu_templates("lgpl", '<<var;name="variant";match="Lesser|Library">>'),
    *_gnu_templates("agpl", "Affero"),
    Template(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_optional('Version')} 2.0 {_optional(_APACHE_TERMS)}",
    ),
    Template(
        "mpl-2.0",
        "notice",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("mit", "notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
)
