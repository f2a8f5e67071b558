"""Sentence patterns for well-known licences, and the rules that map them to SPDX identifiers.

Patterns apply to normalised sentences: lowercased, with words separated by single spaces,
punctuation removed (except version dots and plus signs) and ``EQUIVALENTS`` applied.
"""

# Keyword prefilter: text that contains none of these stems is not licence-related.
LEGAL_CUES = (
    "licen|copyright|©|rights|permission|warrant|redistribut|public domain|liable|as is"
    "|misrepresent|creative ?commons|cc.by|cc0|gpl|gfdl|notice may|acknowledge?ment|\\(c\\)"
)

# Maps spelling variants to the canonical form used in the patterns. Replacements are applied in
# order.
EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "(?:gnu )?(?:lesser|library) (?:general public license|gpl)": "lgpl",
    "(?:gnu )?affero (?:general public license|gpl)": "agpl",
    "(?:gnu )?general public license": "gpl",
    "(?:gnu )?([al]?gpl)v?(\\d)": "$1 $2",
    "gnu ([al]?gpl)": "$1",
    "(?:gnu )?free documentation license": "gfdl",
    "common development and distribution license": "cddl",
    "european union public license": "eupl",
    "python software foundation": "psf",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons": "cc",
    "cc zero": "cc0",
    "attribution": "by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:atives|s)": "nd",
    "(?:version |ver |v |v)(\\d)": "$1",
}

_GRANT = (
    "(?:(?:licensed|released|distributed|available|published|provided)(?: to you)? under"
    "|subject to|governed by|covered by|spdx license identifier|^license)"
    "(?: either)?(?: the terms(?: and conditions)? of)?"
)
_ARTICLE = "(?: the| an?)?"
_NAME = (
    "(?:(?:mit|isc|zlib|unlicense|wtfpl|boost|apache|psf|artistic|mpl|epl|cddl|eupl|[al]?gpl|gfdl"
    "|(?:\\d clause )?bsd(?: \\d clause)?|cc0|cc by(?: nc)?(?: sa| nd)?)"
    "(?: style| software)?(?: license)?"
    "(?: \\d(?:\\.\\d)?)?(?:\\+| or(?: at your option)?(?: any)? later| only)?)"
)
_FREE_SOFTWARE = "redistribute it and or modify it under the terms of the ([al]?gpl)"
_PUBLISHED = "as published by the free software foundation"

# Maps a pattern to the tags assigned to a sentence that contains it. The first match wins.
SENTENCE_PATTERNS = {
    f"(?:not|never|no longer) (?:be |been )?{_GRANT}": "<denial>",
    f"(?:previously|formerly) {_GRANT}": "<history>",
    f"(?:some|with) other [a-z ]{{0,30}}software (?:that )?is {_GRANT}": "<other-work>",
    "permission is hereby granted free of charge to any person or organization": "<boost-grant>",
    "permission is hereby granted free of charge to any person obtaining a copy": "<mit-grant>",
    "and this permission notice.{0,40} shall be included in all": "<mit-condition>",
    "copyright notices in the software and this entire statement": "<boost-condition>",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or"
    " without fee is hereby granted provided that": "<isc-grant>",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or"
    " without fee is hereby granted": "<free-grant>",
    "redistribution and use in source and binary forms with or without modification": "<bsd-grant>",
    "redistributions? of source code must retain": "<bsd-source>",
    "redistributions? in binary form must reproduce": "<bsd-binary>",
    "all advertising materials mentioning features or use": "<bsd-advertising>",
    "be used to endorse or promote products derived from": "<bsd-endorsement>",
    "permission is granted to anyone to use this software for any purpose": "<zlib-grant>",
    "origin of this software must not be misrepresented": "<zlib-origin>",
    "altered source versions must be plainly marked": "<zlib-altered>",
    "this notice may not be removed or altered": "<zlib-notice>",
    "each contributor hereby grants to you a perpetual.{0,80} copyright license": "<apache-grant>",
    "each contributor hereby grants to you a perpetual.{0,120} patent license": "<apache-patent>",
    "give any other recipients of the work or derivative works a copy": "<apache-condition>",
    "this license agreement is between the psf": "<psf-parties>",
    "psf hereby grants licensee a nonexclusive": "<psf-grant>",
    "copyright holder maintains some semblance of artistic control": "<under artistic 1>",
    "copyright holder maintains some artistic control": "<under artistic 2>",
    "lgpl incorporates the terms and conditions of (\\d) of the gpl": "<under lgpl $1>",
    f"distribute and or modify this document under the terms of the ({_NAME})": "<under $1>",
    "free and unencumbered software released into the public domain": "<under unlicense>",
    f"{_FREE_SOFTWARE} {_PUBLISHED} either (\\d(?:\\.\\d)?) .{{0,40}}any later": "<under $1 $2+>",
    f"{_FREE_SOFTWARE}(?: {_PUBLISHED})? (\\d(?:\\.\\d)?)": "<under $1 $2>",
    _FREE_SOFTWARE: "<under $1>",
    f"{_GRANT}{_ARTICLE} ({_NAME}) (?:or|and){_ARTICLE} ({_NAME})": "<under $1><under $2>",
    f"{_GRANT}{_ARTICLE} ({_NAME})": "<under $1>",
    f"dual ({_NAME}) ({_NAME})": "<under $1><under $2>",
    "licenses this file to you under the apache license (\\d\\.\\d)": "<under apache $1>",
    "^(cc (?:by|by nc)(?: sa| nd)? \\d\\.\\d|cc0 1\\.0)": "<under $1>",
    "(?:released|placed|dedicated) (?:in|into|to) the public domain": "<public-domain>",
    "you may not use this file except in compliance with": "<compliance>",
    "you (?:may obtain|should have received) a copy of the": "<copy>",
    "creativecommons org licenses (by(?: nc)?(?: sa| nd)? \\d\\.\\d)": "<under cc $1>",
    "creativecommons org publicdomain zero": "<under cc0>",
    "apache org licenses license (\\d\\.\\d)": "<under apache $1>",
    f"opensource org licenses? ({_NAME})": "<under $1>",
    "provided.{0,80} as is|as is basis|without any warranty": "<as-is>",
    "in no event (?:shall|will)": "<no-liability>",
    "all rights reserved": "<rights-reserved>",
    "(?:copyright|©)(?: c| ©)? \\d{4}|^c \\d{4}": "<copyright>",
}

_NAME_SUFFIX = "(?: style| software)?(?: license)?"
_OR_LATER = "(?:\\+| or[a-z ]* later)"
_BSD = "<bsd-grant><bsd-source><bsd-binary>"
_OPTIONAL_UNKNOWN = "(?:<unknown>)?"
_OPTIONAL_UNKNOWNS = "(?:<unknown>){0,3}"


def _gnu_rules(family: str) -> dict[str, str]:
    tag_prefix = f"<under {family}{_NAME_SUFFIX}"
    spdx = family.upper()
    return {
        f"{tag_prefix} (\\d\\.\\d){_OR_LATER}>": f"{spdx}-$1-or-later",
        f"{tag_prefix} (\\d){_OR_LATER}>": f"{spdx}-$1.0-or-later",
        f"{tag_prefix} (\\d\\.\\d)[^>]*>": f"{spdx}-$1-only",
        f"{tag_prefix} (\\d)[^>]*>": f"{spdx}-$1.0-only",
        f"{tag_prefix}[^>]*>": f"LicenseRef-{spdx}",
    }


def _versioned_rules(name: str, spdx: str) -> dict[str, str]:
    tag_prefix = f"<under {name}{_NAME_SUFFIX}"
    return {
        f"{tag_prefix} (\\d\\.\\d)[^>]*>": f"{spdx}-$1",
        f"{tag_prefix} (\\d)[^>]*>": f"{spdx}-$1.0",
        f"{tag_prefix}(?:{_OR_LATER}| only)?>": f"LicenseRef-{spdx}",
    }


# Maps a pattern over a document's tag sequence to an SPDX identifier. Rules are applied in order
# and consume the tags they match, so a longer licence takes precedence over any shorter licence it
# contains.
RULES = {
    f"{_BSD}<bsd-advertising>{_OPTIONAL_UNKNOWN}<bsd-endorsement>": "BSD-4-Clause",
    f"{_BSD}<bsd-endorsement>(?=<as-is>|$)": "BSD-3-Clause",
    f"{_BSD}(?=<as-is>|$)": "BSD-2-Clause",
    "<mit-grant><mit-condition>(?=<as-is>|$)": "MIT",
    "<boost-grant><boost-condition>": "BSL-1.0",
    "<isc-grant><as-is>": "ISC",
    "<free-grant><as-is>": "0BSD",
    f"<zlib-grant><zlib-origin>{_OPTIONAL_UNKNOWN}<zlib-altered><zlib-notice>": "Zlib",
    f"<apache-grant>{_OPTIONAL_UNKNOWNS}<apache-patent>{_OPTIONAL_UNKNOWNS}<apache-condition>": "Apache-2.0",
    "<psf-parties><psf-grant>|<under psf[^>]*>": "PSF-2.0",
    "<under (?:bsd )?(\\d) clause[^>]*>": "BSD-$1-Clause",
    "<under bsd[^>]*>": "LicenseRef-BSD",
    "<under mit[^>]*>": "MIT",
    "<under isc[^>]*>": "ISC",
    "<under zlib[^>]*>": "Zlib",
    "<under boost[^>]*>": "BSL-1.0",
    "<under unlicense[^>]*>": "Unlicense",
    "<under wtfpl[^>]*>": "WTFPL",
    "<under cc0[^>]*>": "CC0-1.0",
    **_gnu_rules("agpl"),
    **_gnu_rules("lgpl"),
    **_gnu_rules("gpl"),
    **_gnu_rules("gfdl"),
    **_versioned_rules("apache", "Apache"),
    **_versioned_rules("artistic", "Artistic"),
    **_versioned_rules("mpl", "MPL"),
    **_versioned_rules("epl", "EPL"),
    **_versioned_rules("cddl", "CDDL"),
    **_versioned_rules("eupl", "EUPL"),
    **_versioned_rules("cc by nc sa", "CC-BY-NC-SA"),
    **_versioned_rules("cc by nc nd", "CC-BY-NC-ND"),
    **_versioned_rules("cc by nc", "CC-BY-NC"),
    **_versioned_rules("cc by sa", "CC-BY-SA"),
    **_versioned_rules("cc by nd", "CC-BY-ND"),
    **_versioned_rules("cc by", "CC-BY"),
    "<public-domain>": "LicenseRef-PublicDomain",
    # A grant with missing, extra or reordered conditions needs manual review.
    "<[a-z]+-grant>": "LicenseRef-Altered",
    # This phrase often accompanies open licences, so it only applies when no other rule matched.
    "^[^\\[]*<rights-reserved>[^\\[]*$": "LicenseRef-AllRightsReserved",
}

# Maps each usage category to a pattern over SPDX identifiers, most restrictive first.
CATEGORIES = {
    "reserved": "AllRightsReserved",
    "restricted": "-NC|-ND",
    "review": "Altered",
    "copyleft": "GPL|GFDL|MPL|EPL|CDDL|EUPL|Artistic|-SA",
    "permissive": "MIT|BSD|Apache|PSF|ISC|Zlib|BSL|CC-BY",
    "public domain": "CC0|Unlicense|WTFPL|PublicDomain",
}
