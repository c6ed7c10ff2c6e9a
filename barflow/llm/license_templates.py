"""Templates for common licenses and license notices, in SPDX template markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
``<<var;name="...";words="N">>`` matches up to N arbitrary words.
"""

# Short phrases that identify a license anywhere in a text, as (label, phrase) pairs.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name="software";words="10">> to deal in the Software without restriction, including
<<beginOptional>> without limitation <<endOptional>> the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice <<beginOptional>> (including the next paragraph) <<endOptional>> shall be
included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and <<beginOptional>> /or <<endOptional>> distribute this software
for any purpose with or without fee is hereby granted, provided that the above copyright notice and
this permission notice appear in all copies.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<var;name="bullet";words="1">> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
<<var;name="bullet";words="1">> Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED <<var;name="holder";words="16">> "AS IS"
"""

_NO_ENDORSEMENT = """
<<var;name="bullet";words="1">> Neither the name of <<var;name="holder";words="16">> nor the names
of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, <<beginOptional>> Version <<endOptional>> 2.0
<<beginOptional>> (the "License"); you may not use <<var;name="work";words="4">> except in
compliance with the License. <<endOptional>>
"""

_MOZILLA_NOTICE = """
subject to the terms of the Mozilla Public License, <<var;name="version";words="1">> 2.0
"""

_GNU_NOTICE = """
under <<beginOptional>> the terms of <<endOptional>> the GNU {kind} General Public License
<<beginOptional>> as published by the Free Software Foundation,
<<beginOptional>> either <<endOptional>> <<endOptional>> version {version}
"""

_CREATIVE_COMMONS_NOTICE = """
under <<var;name="article";words="1">> Creative Commons Attribution {terms} {version}
"""

_CREATIVE_COMMONS_TERMS = {
    "cc-by": "",
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial-ShareAlike",
    "cc-by-nc-nd": "NonCommercial-NoDerivatives",
}

# Full license grants and notices, as (label, template) pairs.
TEMPLATES = (
    ("mit", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD.format(third_clause="")),
    ("bsd-3-clause", _BSD.format(third_clause=_NO_ENDORSEMENT)),
    ("apache-2", _APACHE_NOTICE),
    ("mpl-2", _MOZILLA_NOTICE),
    ("gpl-2", _GNU_NOTICE.format(kind="", version="2")),
    ("gpl-3", _GNU_NOTICE.format(kind="", version="3")),
    ("lgpl-2.1", _GNU_NOTICE.format(kind="Lesser", version="2.1")),
    ("lgpl-3", _GNU_NOTICE.format(kind="Lesser", version="3")),
    ("agpl-3", _GNU_NOTICE.format(kind="Affero", version="3")),
    *(
        (label, _CREATIVE_COMMONS_NOTICE.format(terms=terms, version=version))
        for label, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "all-rights-reserved",
        "All rights <<beginOptional>> are <<endOptional>> reserved.",
    ),
)
