"""Sentence patterns for public license notices, and the rules that map them to licenses.

Patterns are Java regular expressions matched against normalized sentences: text is lowercased,
"licence" is replaced with "license", and each run of characters other than ASCII letters and digits
becomes a single space, so "2.0" becomes "2 0". A "+" after a version is replaced with "or later".
"""

from typing import NamedTuple

# Prefilter: every known sentence contains one of these keywords, so other text skips regex matching.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "distribut",
    "released",
    "available",
    "provided",
    "warrant",
    "endorse",
    "advertising",
    "misrepresented",
    "domain",
    "commons",
    "cc0",
    "later",
    "vorbehalten",
    "droits",
    "derechos",
)


def _normalize_license_name(license_name: str) -> str:
    return "".join(filter(str.isalnum, license_name.lower().removesuffix(".0")))


_NOT_NEGATED = "(?<! (?:not|never|longer|[a-z]{2,5}n t) [a-z]{0,12} ?)"
_LICENSED_UNDER = (
    f"(?:{_NOT_NEGATED}(?:licensed|released|distributed|available|provided) under"
    "(?: the terms of)?(?: the| an| a)?"
    "|redistribute it and or modify it under the terms of the|spdx license identifier|license)"
)
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_GFDL = f"(?:{_LICENSED_UNDER}|terms of the) (?:gnu free documentation license|gfdl)"
_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version | v |v| v| )"
_CC_BY = f"(?:{_LICENSED_UNDER} (?:cc by|creative commons attribution)|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Titles of the full GNU license texts.
_GNU_TITLES = {
    "AGPL-3.0": "affero general public license version 3 19 november 2007",
    "LGPL-3.0": "lesser general public license version 3 29 june 2007",
    "LGPL-2.1": "lesser general public license version 2 1 february 1999",
    "LGPL-2.0": "library general public license version 2 june 1991",
    "GPL-3.0": "general public license version 3 29 june 2007",
    "GPL-2.0": "general public license version 2 june 1991",
    "GPL-1.0": "general public license version 1 february 1989",
    "GFDL-1.3": "free documentation license version 1 3 3 november 2008",
    "GFDL-1.2": "free documentation license version 1 2 november 2002",
}

SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c|copyright|[12][0-9]{3})",
    "spdx_or": "spdx license alternative",
    **{
        f"{_normalize_license_name(name)}_title": f"gnu {title}"
        for name, title in _GNU_TITLES.items()
    },
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies",
    "apache2_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "mpl11_title": "(?<=^ )mozilla public license version 1 1",
    "mpl2_title": "(?<=^ )mozilla public license version 2 0",
    "artistic_title": "(?<=^ )the artistic license",
    "artistic_intent": "to state the conditions under which a package may be copied",
    "cc_title": "creative commons legal code",
    "cc0_universal": "(?<=^ )cc0 1 0 universal",
    "rights_reserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits r serv s"
        "|todos los derechos reservados"
    ),
    "as_is": "(?:the|this) software is provided (?:[a-z]+ ){0,8}as is",
    "no_warranty": "distributed in the hope that it will be useful",
    "or_later": "any later version|[0-9] or later",
    "mit_named": f"{_LICENSED_UNDER} (?:mit|expat)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_named": f"{_LICENSED_UNDER} isc",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd2_named": f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_named": f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorse": "be used to endorse or promote products",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_named": f"{_LICENSED_UNDER} (?:boost software license|bsl 1 0)",
    "apache2_named": f"{_LICENSED_UNDER} apache(?: software)?(?: license)?{_VERSION}2",
    "apache_copy": "you may obtain a copy of the license at",
    "mpl11_named": f"(?:{_LICENSED_UNDER}|subject to the) (?:mozilla public license|mpl){_VERSION}1 1",
    "mpl2_named": f"(?:{_LICENSED_UNDER}|terms of the) (?:mozilla public license|mpl){_VERSION}2",
    "epl2_named": f"{_LICENSED_UNDER} (?:eclipse public license|epl){_VERSION}2",
    "gpl1_named": f"{_LICENSED_UNDER} {_GPL}{_VERSION}1",
    "gpl2_named": f"{_LICENSED_UNDER} {_GPL}{_VERSION}2",
    "gpl3_named": f"{_LICENSED_UNDER} {_GPL}{_VERSION}3",
    "lgpl2_named": f"{_LICENSED_UNDER} {_LGPL}{_VERSION}2(?! 1 )",
    "lgpl21_named": f"{_LICENSED_UNDER} {_LGPL}{_VERSION}2 1",
    "lgpl3_named": f"{_LICENSED_UNDER} {_LGPL}{_VERSION}3",
    "agpl3_named": f"{_LICENSED_UNDER} {_AGPL}{_VERSION}3",
    "gfdl12_named": f"{_GFDL}{_VERSION}1 2",
    "gfdl13_named": f"{_GFDL}{_VERSION}1 3",
    "cc0_named": f"{_LICENSED_UNDER} (?:cc0|creative commons zero)|creativecommons org publicdomain zero",
    "cc_by_named": f"{_CC_BY}(?!{_NC}|{_SA}|{_ND})",
    "cc_by_sa_named": f"{_CC_BY}{_SA}",
    "cc_by_nd_named": f"{_CC_BY}{_ND}",
    "cc_by_nc_named": f"{_CC_BY}{_NC}(?!{_SA}|{_ND})",
    "cc_by_nc_sa_named": f"{_CC_BY}{_NC}{_SA}",
    "cc_by_nc_nd_named": f"{_CC_BY}{_NC}{_ND}",
    "unlicense_grant": "free and unencumbered software released",
    "public_domain": f"{_NOT_NEGATED}(?:released|dedicated|placed) (?:in|into|to) the public domain",
}


class LicenseRule(NamedTuple):
    """A license, its category, and the ordered sentence identifiers that must match.

    A full license text may be followed by sample notices. `absorbs` lists the trailing sentences
    that the rule also consumes, so they are not matched separately.
    """

    license: str
    category: str
    sentences: tuple[str, ...]
    absorbs: tuple[str, ...] = ()


# Ordered from most to least restrictive.
CATEGORIES = ("reserved", "restricted", "copyleft", "permissive", "public_domain")

_BSD_SENTENCES = ("bsd_grant", "bsd_source", "bsd_binary")
_GNU_SENTENCES = {
    name: f"{_normalize_license_name(name)}_named" for name in _GNU_TITLES
}
_SAMPLE_NOTICE_SENTENCES = (
    "copyright",
    "rights_reserved",
    "as_is",
    "no_warranty",
    "or_later",
    "apache_copy",
)


def _build_gnu_text_rule(name: str) -> LicenseRule:
    header_sentences = (
        f"{_normalize_license_name(name)}_title",
        "copyright",
        "gnu_verbatim",
    )
    return LicenseRule(
        f"{name}-only",
        "copyleft",
        header_sentences,
        (*_SAMPLE_NOTICE_SENTENCES, _GNU_SENTENCES[name]),
    )


# Rules are applied in order and consume the sentences they match, so the longer of two similar
# rules must come first.
LICENSE_RULES = (
    *map(_build_gnu_text_rule, _GNU_SENTENCES),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        ("apache2_title", "apache_terms"),
        _SAMPLE_NOTICE_SENTENCES,
    ),
    LicenseRule(
        "MPL-1.1",
        "copyleft",
        ("mpl11_title",),
        (*_SAMPLE_NOTICE_SENTENCES, "mpl11_named"),
    ),
    LicenseRule("MPL-2.0", "copyleft", ("mpl2_title",), _SAMPLE_NOTICE_SENTENCES),
    LicenseRule(
        "Artistic-1.0",
        "permissive",
        ("artistic_title", "artistic_intent"),
        _SAMPLE_NOTICE_SENTENCES,
    ),
    LicenseRule(
        "CC0-1.0",
        "public_domain",
        ("cc_title", "cc0_universal"),
        _SAMPLE_NOTICE_SENTENCES,
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_SENTENCES, "bsd_advertising", "bsd_endorse"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_SENTENCES, "bsd_endorse")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SENTENCES),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd3_named",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd2_named",)),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("MIT", "permissive", ("mit_named",)),
    LicenseRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_named",)),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("BSL-1.0", "permissive", ("boost_named",)),
    LicenseRule("Apache-2.0", "permissive", ("apache2_named",)),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (sentence_id, "or_later"))
        for name, sentence_id in _GNU_SENTENCES.items()
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", (sentence_id,))
        for name, sentence_id in _GNU_SENTENCES.items()
    ),
    LicenseRule("MPL-1.1", "copyleft", ("mpl11_named",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl2_named",)),
    LicenseRule("EPL-2.0", "copyleft", ("epl2_named",)),
    LicenseRule("CC-BY-NC-ND", "restricted", ("cc_by_nc_nd_named",)),
    LicenseRule("CC-BY-NC-SA", "restricted", ("cc_by_nc_sa_named",)),
    LicenseRule("CC-BY-NC", "restricted", ("cc_by_nc_named",)),
    LicenseRule("CC-BY-ND", "restricted", ("cc_by_nd_named",)),
    LicenseRule("CC-BY-SA", "copyleft", ("cc_by_sa_named",)),
    LicenseRule("CC-BY", "permissive", ("cc_by_named",)),
    LicenseRule("CC0-1.0", "public_domain", ("cc0_named",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant", "public_domain")),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("rights_reserved",)),
)
