"""Patterns for known licence sentences, and the rules that identify a licence from a sequence of them.

Sentence patterns expect normalised text: lower case, "license" for "licence", single spaces, and no punctuation
except the dots in version numbers. Licences use their SPDX identifiers where available.
"""

# Sentences with none of these keywords are not treated as part of a licence notice.
KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "advertising materials",
)

_LICENSED_UNDER_PATTERN = (
    "(?:(?:(?:licensed|released|distributed|available|published|provided|modify it) under|subject to|governed by)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?|spdx license identifier|^license)"
)


def _build_version_pattern(version: str) -> str:
    return rf"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?{version}"


_GNU_LICENCES = {
    "AGPL": ("affero general public license|agpl", ["3.0"]),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ["2.1", "3.0", "2.0"]),
    "GPL": ("general public license|gpl", ["3.0", "2.0"]),
    "GFDL": ("free documentation license|gfdl", ["1.3", "1.2"]),
}

_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_BY_PATTERN = (
    "(?:cc by|creative commons attribution|creativecommons org licenses by)"
)

# Patterns for sentences that grant a licence by name, most specific first.
_GRANT_PATTERNS = {
    "Apache-2.0": rf"{_LICENSED_UNDER_PATTERN} apache(?: software)?{_build_version_pattern('2(?:.0)?')}",
    "MPL-2.0": rf"{_LICENSED_UNDER_PATTERN} (?:mozilla public|mpl){_build_version_pattern('2(?:.0)?')}",
    "EPL-2.0": rf"{_LICENSED_UNDER_PATTERN} (?:eclipse public|epl){_build_version_pattern('2(?:.0)?')}",
    "BSL-1.0": rf"{_LICENSED_UNDER_PATTERN} (?:boost software|bsl){_build_version_pattern('1.0')}",
    "MIT": rf"{_LICENSED_UNDER_PATTERN} (?:mit|expat)|^(?:the )?mit license",
    "ISC": rf"{_LICENSED_UNDER_PATTERN} isc|^isc license",
    "BSD-3-Clause": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-2-Clause": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "Unlicense": rf"{_LICENSED_UNDER_PATTERN} unlicense|free and unencumbered software released into the public domain",
    **{
        f"{name}-{version}".rstrip(
            "-"
        ): rf"{_LICENSED_UNDER_PATTERN} (?:gnu )?(?:{title})"
        + (version and _build_version_pattern(version.replace(".0", "(?:.0)?")))
        for name, (title, versions) in _GNU_LICENCES.items()
        for version in [*versions, ""]
    },
    "CC0-1.0": "cc0|creative commons zero",
    **{
        "-".join(["CC-BY", *terms, *version]): " ".join(
            [_CC_BY_PATTERN, *map(_CC_TERMS.get, terms), *version]
        )
        for terms in (["NC", "SA"], ["NC", "ND"], ["NC"], ["SA"], ["ND"], [])
        for version in (["4.0"], ["3.0"], [])
    },
    "Public-Domain": "(?:released into|dedicated to|placed in|work is in) the public domain",
}

# (sentence id, pattern) pairs in priority order. Matched text is consumed, so later patterns cannot match it.
SENTENCE_PATTERNS = (
    ("DENIED", rf"(?:not|no longer|never) {_LICENSED_UNDER_PATTERN} [a-z0-9. ]*"),
    *((f"UNDER_{name.upper()}", pattern) for name, pattern in _GRANT_PATTERNS.items()),
    ("OR_LATER", "(?:or )?(?:at your option )?any later version|or later"),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "MIT_NOTICE",
        "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "ISC_NOTICE",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_ENDORSE",
        "be used to endorse or promote products derived from this software without specific prior",
    ),
    ("AS_IS", "software is provided (?:by .{1,80} )?as is"),
    ("NO_LIABILITY", "in no event shall .{1,80} be liable for any"),
    ("COPYRIGHT", r"copyright (?:c )?\d{4}"),
    ("RIGHTS_RESERVED", "all rights reserved"),
)

_TOKEN_GAP_PATTERN = r"(?: \S+){0,3}?"
_OR_LATER_LICENCES = [
    f"{name}-{version}"
    for name, (_, versions) in _GNU_LICENCES.items()
    for version in versions
]

# (licence, pattern over sentence ids) pairs in priority order. A rule consumes the sentences it matches. A rule
# whose licence is None consumes them without reporting a licence.
RULES = (
    (None, rf"RIGHTS_RESERVED(?={_TOKEN_GAP_PATTERN} (?:UNDER_|[A-Z]+_GRANT))"),
    (
        "BSD-4-Clause",
        f"BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING{_TOKEN_GAP_PATTERN} BSD_ENDORSE",
    ),
    ("BSD-3-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"),
    ("BSD-2-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS"),
    ("BSD-1-Clause", "BSD_GRANT BSD_SOURCE AS_IS"),
    ("MIT", "MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "MIT_GRANT AS_IS"),
    ("ISC", "ISC_GRANT ISC_NOTICE"),
    ("0BSD", "ISC_GRANT AS_IS"),
    *((f"{name}-or-later", f"UNDER_{name} OR_LATER") for name in _OR_LATER_LICENCES),
    *((name, f"UNDER_{name.upper()}") for name in _GRANT_PATTERNS),
    ("Unrecognised", "[A-Z]+_GRANT"),
    ("All-Rights-Reserved", "RIGHTS_RESERVED"),
)

# (category, licence name pattern) pairs, from most to least restrictive.
CATEGORIES = (
    ("proprietary", "^All-Rights-Reserved"),
    ("restricted", "^CC-BY.*-N[CD]"),
    ("unrecognised", "^Unrecognised"),
    ("copyleft", "^(?:[AL]?GPL|GFDL|MPL|EPL|CC-BY-SA)"),
    ("permissive", "^(?:Apache|MIT|ISC|0?BSD|BSL|CC-BY)"),
    ("public_domain", "^(?:CC0|Unlicense|Public-Domain)"),
)
