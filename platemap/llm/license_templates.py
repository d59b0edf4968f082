"""Phrases and templates used for license detection.

In a template, ``[...]`` is optional, ``(a|b)`` is an alternation, and ``<name:n>`` matches one to n
arbitrary words. Everything else is required. Matching ignores case and punctuation.
"""

# Maps each phrase that mentions a license family to that family's label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_LICENSED_UNDER = (
    "(licensed|released|distributed|published|available) under [the terms of] [the|a]"
)
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [<bullet:1>] Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""


def _gnu_template(name: str, version: str) -> str:
    return f"""({_LICENSED_UNDER}|modify it under the terms of the) GNU {name} (License|Licence)
        [as published by the Free Software Foundation] [either] version {version}"""


def _creative_commons_template(short_name: str, long_name: str) -> str:
    return f"{_LICENSED_UNDER} (CC {short_name}|Creative Commons {long_name}) (1.0|2.0|2.5|3.0|4.0) [International]"


# Standard notices and grants of common licenses, keyed by lowercase SPDX identifier if one exists.
TEMPLATES = {
    "mit": f"""{_LICENSED_UNDER} MIT (License|Licence)
        | Permission is hereby granted, free of charge, to any person obtaining a copy of
        <work:12> to deal in the (Software|Materials) without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the (Software|Materials), and to permit persons to whom the
        (Software is|Materials are) furnished to do so, subject to the following conditions""",
    "apache-2.0": f"""{_LICENSED_UNDER} Apache [Software] (License|Licence) [Version] 2.0
        [the "License"; you may not use this <work:2> except in compliance with the License]""",
    "gpl-2.0": _gnu_template("General Public", "2"),
    "gpl-3.0": _gnu_template("General Public", "3"),
    "lgpl-2.1": _gnu_template("Lesser General Public", "2.1"),
    "lgpl-3.0": _gnu_template("Lesser General Public", "3"),
    "agpl-3.0": _gnu_template("Affero General Public", "3"),
    "mpl-2.0": f"""({_LICENSED_UNDER}|subject to the terms of the)
        Mozilla Public (License|Licence) [v|Version] 2.0""",
    "bsd-2-clause": f"{_BSD_GRANT} This software is provided [by <holder:10>] as is",
    "bsd-3-clause": f"""{_BSD_GRANT} [<bullet:1>] Neither the name of <holder:10> nor the names of
        [its] contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
    "isc": """Permission to use, copy, modify, and [or] distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-1.0": f"{_LICENSED_UNDER} [Creative Commons] CC0 [1.0] [Universal]",
    "cc-by": _creative_commons_template("BY", "Attribution"),
    "cc-by-sa": _creative_commons_template("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": _creative_commons_template("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": _creative_commons_template("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa": _creative_commons_template(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "cc-by-nc-nd": _creative_commons_template(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "all-rights-reserved": "[Copyright <holder:10>] All rights reserved",
}
