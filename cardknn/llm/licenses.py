"""Licences named or quoted in documents, recognised sentence by sentence.

A text is cut into sentences. Each is normalised and searched for the known
phrases of licences; sentences without any are dropped. What remains is a short
sequence of phrase ids, against which the rules are matched in order: a rule names the
phrases that make up a licence, in their order, and other text may stand
between them. The phrases a rule has matched are used up, so a general rule
does not report a licence again that a more special one has found.

Everything happens within the row of a document, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that may stand between "licensed under" and the name of a licence, other licences among them.
_BEFORE_NAME = (
    r"(?:(?:the|an?|terms|conditions|and|or|of|either|both|any|later|version|v?[0-9]+|licen[sc]es?|gnu|lesser|library|affero|"
    r"general|public|mozilla|apache|software|mit|expat|bsd|isc|a?l?gplv?[0-9]*|mpl|clause|style|new|revised|modified|"
    r"simplified|permissive|free|open|source|standard|same|creative|commons|attribution|cc|by|boost|eclipse|european|union) ){0,20}?"
)


def _named(names: str) -> str:
    """The phrase that puts any subject under one of the licences called ``names``, or has the name as a heading."""
    verb = r"(?<!not |never |longer )(?:licen[sc]ed|licen[sc]es|released|(?:re)?distributed|available|published|provided|offered)"
    under = rf"(?:{verb} (?:[a-z0-9]+ ){{0,6}}?under|governed by|spdx licen[sc]e identifier|^licen[sc]e) {_BEFORE_NAME}(?:{names})"
    return rf"{under}|^(?:the )?(?:gnu )?(?:{names})(?: (?:version )?v?[0-9 ]+)?$"


def _version(name: str, version: str) -> str:
    """The name of a licence with its version behind or before it."""
    return rf"{name}(?: licen[sc]e)? ?(?:version |v )?v?{version}(?: 0)?\b(?! [1-9])|version {version}(?: 0)? of the (?:gnu )?{name}"


_GPL = r"(?<!lesser |library |affero )(?:general public licen[sc]e|gpl)"
_LGPL = r"(?:(?:lesser|library) (?:general public licen[sc]e|gpl)|lgpl)"
_AGPL = r"(?:affero (?:general public licen[sc]e|gpl)|agpl)"
_EPL = r"(?:eclipse public licen[sc]e|epl)"
_EUPL = r"(?:european union public licen[sc]e|eupl)"
_CC = r"(?:(?:cc|creative commons) (?:by|attribution))"
_NC, _SA, _ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv[a-z]*)"


#: Id and phrase, as it stands anywhere in a normalised sentence: small letters and digits, other runs made one space.
#: No phrase may reach over a sentence end, which is also a semicolon or a colon.
SENTENCES = {
    "named_mit": _named(r"(mit|expat) licen[sc]e|mit(?= style| x11| or| and|$)|(?<=identifier )mit"),
    "named_apache2": _named(r"apache (software )?(licen[sc]e )?(version |v )?v?2|version 2( 0)? of the apache licen[sc]e"),
    "named_apache": _named(r"(?<!version 2 of the )(?<!version 2 0 of the )apache (software )?licen[sc]e(?! (version |v )?v?2\b)"),
    "named_gpl2": _named(_version(_GPL, "2")),
    "named_gpl3": _named(_version(_GPL, "3")),
    "named_gpl": _named(rf"{_GPL}(v?[0-9])?"),
    "named_lgpl21": _named(_version(_LGPL, "2 1")),
    "named_lgpl3": _named(_version(_LGPL, "3")),
    "named_lgpl": _named(rf"{_LGPL}(v?[0-9])?"),
    "named_agpl3": _named(_version(_AGPL, "3")),
    "named_agpl": _named(rf"{_AGPL}(v?[0-9])?"),
    "named_epl1": _named(_version(_EPL, "1")),
    "named_epl2": _named(_version(_EPL, "2")),
    "named_eupl": _named(_EUPL),
    "named_boost": _named(r"boost software licen[sc]e|bsl 1"),
    "named_zlib": _named(r"zlib( libpng)?( licen[sc]e|$)"),
    "named_unlicense": _named(r"unlicense"),
    "named_mpl2": _named(r"(mozilla public licen[sc]e|mpl) (version |v )?v?2"),
    "named_bsd3": _named(r"bsd (3|three) clause|(3|three) clause bsd|(new|revised|modified) bsd"),
    "named_bsd2": _named(r"bsd (2|two) clause|(2|two) clause bsd|simplified bsd"),
    "named_bsd": _named(r"(?<!clause |new |revised |modified |simplified )bsd (style )?licen[sc]e"),
    "named_isc": _named(r"isc licen[sc]e|(?<=identifier )isc"),
    "named_cc0": _named(r"cc0|(cc|creative commons) (zero|0)"),
    "named_cc_nc_sa": _named(_CC + _NC + _SA),
    "named_cc_nc_nd": _named(_CC + _NC + _ND),
    "named_cc_nc": _named(rf"{_CC}{_NC}(?!{_SA}|{_ND})"),
    "named_cc_sa": _named(_CC + _SA),
    "named_cc_nd": _named(_CC + _ND),
    "named_cc_by": _named(rf"{_CC}(?!{_NC}|{_SA}|{_ND})"),
    "named_cc": _named(r"creative commons licen[sc]e"),
    "named_spdx": r"spdx licen[sc]e identifier [a-z0-9]+",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": r"the software is provided as is without warranty of any kind express or implied",
    "isc_grant": r"permission to use copy modify and (or )?distribute this software for any purpose",
    "isc_as_is": r"the software is provided as is and .*disclaims all warranties",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_names": r"may be used to endorse or promote products",
    "bsd_as_is": r"as is and any express or implied warranties",
    "apache_terms": r"you may not use this file except in compliance with the licen[sc]e",
    "gpl_terms": r"you (can|may) redistribute it and or modify it under the terms of (version [0-9 ]+ of )?the gnu general "
    r"public licen[sc]e",
    "lgpl_terms": r"you (can|may) redistribute it and or modify it under the terms of (version [0-9 ]+ of )?the gnu (lesser|"
    r"library) general public licen[sc]e",
    "version_2": r"(either|only) version 2( 0)? of the licen[sc]e",
    "version_21": r"(either|only) version 2 1 of the licen[sc]e",
    "version_3": r"(either|only) version 3( 0)? of the licen[sc]e",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "boost_grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "mpl_terms": r"this source code form is subject to the terms of the mozilla public licen[sc]e v(ersion)? 2 0",
}

#: Licence and its sentences in order; special rules stand before general ones.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names", "bsd_as_is"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_as_is"]),
    ("MIT", ["mit_grant", "mit_notice", "mit_as_is"]),
    ("ISC", ["isc_grant", "isc_as_is"]),
    ("Apache-2.0", ["named_apache2", "apache_terms"]),
    ("Apache-2.0", ["named_apache2"]),
    ("Apache", ["named_apache", "apache_terms"]),
    ("Apache", ["named_apache"]),
    ("MIT", ["named_mit"]),
    ("LGPL-2.1", ["lgpl_terms", "version_21"]),
    ("LGPL-3.0", ["lgpl_terms", "version_3"]),
    ("LGPL", ["lgpl_terms"]),
    ("LGPL-2.1", ["named_lgpl21", "named_lgpl"]),
    ("LGPL-3.0", ["named_lgpl3", "named_lgpl"]),
    ("LGPL", ["named_lgpl"]),
    ("AGPL-3.0", ["named_agpl3", "named_agpl"]),
    ("AGPL", ["named_agpl"]),
    ("GPL-2.0", ["gpl_terms", "version_2"]),
    ("GPL-3.0", ["gpl_terms", "version_3"]),
    ("GPL", ["gpl_terms"]),
    ("GPL-2.0", ["named_gpl2", "named_gpl"]),
    ("GPL-3.0", ["named_gpl3", "named_gpl"]),
    ("GPL", ["named_gpl"]),
    ("EPL-1.0", ["named_epl1"]),
    ("EPL-2.0", ["named_epl2"]),
    ("EUPL", ["named_eupl"]),
    ("BSL-1.0", ["boost_grant"]),
    ("BSL-1.0", ["named_boost"]),
    ("Zlib", ["zlib_grant", "zlib_origin"]),
    ("Zlib", ["named_zlib"]),
    ("Unlicense", ["unlicense_grant"]),
    ("Unlicense", ["named_unlicense"]),
    ("MPL-2.0", ["mpl_terms"]),
    ("MPL-2.0", ["named_mpl2"]),
    ("BSD-3-Clause", ["named_bsd3"]),
    ("BSD-2-Clause", ["named_bsd2"]),
    ("BSD", ["named_bsd"]),
    ("ISC", ["named_isc"]),
    ("CC0-1.0", ["named_cc0"]),
    ("CC-BY-NC-SA", ["named_cc_nc_sa"]),
    ("CC-BY-NC-ND", ["named_cc_nc_nd"]),
    ("CC-BY-NC", ["named_cc_nc"]),
    ("CC-BY-SA", ["named_cc_sa"]),
    ("CC-BY-ND", ["named_cc_nd"]),
    ("CC-BY", ["named_cc_by"]),
    ("Creative Commons", ["named_cc"]),
    ("SPDX tag", ["named_spdx"]),
]

#: A sentence without any of these words is none of the above.
_HINTS = r"(?is)licen[sc]e|permi|misrepresented|unencumbered|redistribut|copyright|warrant|free software|endorse|(?:released|distributed|available|published|provided|offered)\b.{0,60}?\bunder\s"
#: The dot of "v. 2.0" and the colon of an SPDX tag end no sentence.
_SENTENCE_END = r"(?i)(?<=[.;:!?])(?<!\bv\.)(?<!\bver\.)(?<!identifier:)(?<!licen[sc]e:)\s+|\n\s*\n"


#: A sentence that names a licence which none of the phrases knows; no rule has it.
UNKNOWN = "unknown_license"
_UNKNOWN = (
    r"(?<!not |never |longer )\b(licen[sc]ed|released|distributed) under the (?!same |terms |above |following )([a-z0-9]+ ){1,6}?licen[sc]e\b"
    r"|^spdx licen[sc]e identifier"
)

#: Phrases as single characters, so that rules are patterns over them.
_SIGNS = {name: chr(256 + i) for i, name in enumerate([*SENTENCES, UNKNOWN])}


def _phrase_ids(plain: Column) -> Column:
    """Ids of all phrases in a normalised sentence."""
    found = F.array(*[F.when(plain.rlike(rf"\b(?:{phrase})\b"), F.lit(name)) for name, phrase in SENTENCES.items()])
    names = F.exists(found, lambda name: name.isNotNull() & (name != "named_spdx"))
    return F.array_compact(F.array_append(found, F.when(~names & plain.rlike(_UNKNOWN), F.lit(UNKNOWN))))


def _rule(license: str, phrases: list[str]) -> Column:
    """A rule as a pattern; a gap holds neither the next phrase nor another start, so matching takes linear time."""
    signs = [_SIGNS[p] for p in phrases]
    pattern = signs[0] + "".join(f"([^{signs[0]}{b}]*){b}" for b in signs[1:])
    gaps = "".join(f"${i}" for i in range(1, len(signs)))
    return F.struct(F.lit(pattern).alias("pattern"), F.lit(gaps).alias("gaps"), F.lit(license).alias("license"))


def _apply_rule(state: Column, rule: Column) -> Column:
    """Take the phrases of ``rule`` out of the sequence wherever they match; those in between stay."""
    left = F.regexp_replace(state["sentences"], rule["pattern"], rule["gaps"])
    found = F.when(left != state["sentences"], F.array_append(state["licenses"], rule["license"]))
    return F.struct(left.alias("sentences"), F.coalesce(found, state["licenses"]).alias("licenses"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Recognise the licences of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``license_sentences`` (ids in text
    order), ``licenses`` (distinct names in rule order) and ``unresolved``,
    true when licence sentences are left that no rule explains. A text that
    is empty or NULL has none.
    """
    sentences = F.filter(F.split("text", _SENTENCE_END), lambda s: s.rlike(_HINTS))
    plain = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    ids = F.flatten(F.transform(plain, _phrase_ids))
    ids = F.when(F.col("text").rlike(_HINTS), ids)
    scanned = docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("license_sentences"))
    signs = F.create_map(*[F.lit(x) for pair in _SIGNS.items() for x in pair])
    start = F.struct(
        F.array_join(F.transform("license_sentences", lambda name: signs[name]), "").alias("sentences"),
        F.array().cast("array<string>").alias("licenses"),
    )
    rules = F.array(*[_rule(*rule) for rule in RULES])
    matched = F.when(F.size("license_sentences") > 0, F.aggregate(rules, start, _apply_rule))
    return scanned.withColumn("matched", matched).select(
        "doc_id",
        "license_sentences",
        F.coalesce(F.array_distinct("matched.licenses"), F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.col("matched.sentences") != "", F.lit(False)).alias("unresolved"),
    )
