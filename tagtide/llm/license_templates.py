"""Common public license notices as ``(label, template)`` pairs. See ``licenses`` for the template syntax."""

# Short phrases that match anywhere in a text, regardless of context.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_VERSION = '<<var;name="version";match="v?[0-9]+";words="1-2">>'
_ANY_VERSION = f"<<beginOptional>> <<beginOptional>> version <<endOptional>> {_VERSION} <<endOptional>>"
_LICENSED_UNDER = '<<var;match="licensed|released|distributed|published|available";words="1-1">> under'
_LICENSED_UNDER_THE = f"{_LICENSED_UNDER} <<beginOptional>> the terms of <<endOptional>> <<beginOptional>> the <<endOptional>>"

_GNU_NAMES = {
    "gnu-gpl": "GNU General Public License",
    "gnu-lgpl": 'GNU <<var;match="lesser|library";words="1-1">> General Public License',
    "gnu-agpl": "GNU Affero General Public License",
}

_CREATIVE_COMMONS_TERMS = {
    "nc": "NonCommercial",
    "nd": '<<var;match="noderivatives|noderivs";words="1-1">>',
    "sa": "ShareAlike",
    "nc-nd": 'NonCommercial <<var;match="noderivatives|noderivs";words="1-1">>',
    "nc-sa": "NonCommercial ShareAlike",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    <<var;words="0-1">> Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    <<var;words="0-1">> Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

NOTICE_TEMPLATES = (
    ("mit", f"{_LICENSED_UNDER_THE} MIT License"),
    (
        "mit",
        """
        <<beginOptional>> Copyright <<var;name="holder";words="1-20">> <<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        <<beginOptional>> (including the next paragraph) <<endOptional>>
        shall be included in all copies or substantial portions of the Software.
        """,
    ),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER_THE} Apache License, <<beginOptional>> Version <<endOptional>> 2.0",
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    (
        "bsd-3-clause",
        f"""
        {_BSD_CONDITIONS} <<var;words="0-1">> Neither the name of <<var;name="holder";words="1-12">> nor the names of
        its contributors may be used to endorse or promote products derived from this software without specific prior
        written permission.
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and <<beginOptional>> or <<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", f"{_LICENSED_UNDER_THE} CC0 {_ANY_VERSION}"),
    ("cc-by", f"Creative Commons Attribution {_VERSION}"),
    *[
        (f"cc-by-{code}", f"CC BY-{code} {_ANY_VERSION}")
        for code in _CREATIVE_COMMONS_TERMS
    ],
    *[
        (f"cc-by-{code}", f"Creative Commons Attribution-{terms} {_VERSION}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ],
    *[
        (label, f"{_LICENSED_UNDER_THE} {name} {_ANY_VERSION}")
        for label, name in _GNU_NAMES.items()
    ],
)
