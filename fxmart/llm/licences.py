"""Licences named in documents, recognised by their names, notices and grants.

A text is cut into normalised sentences: words only, with marks where lines
end, so neither line wrapping nor comment signs part a notice.  Each sentence is
mapped to the identifiers of the licence names and grants it states, mostly
none, and the identifiers in text order are matched against ordered rules.  A
rule takes the identifiers it matches, so a later, more general rule sees only
what is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In all patterns a space stands for any gap within a sentence, a wrapped line included, and [\n.] for the end of a line or sentence.
LICENCE = "licen[sc]e"


def _version(number: str) -> str:
    return rf"(?: {LICENCE})?(?: version|[ ]?v)?[ .]?{number}(?: 0)*\b"


def _gnu(name: str, short: str, number: str) -> str:
    full = rf"(?:gnu )?(?:{name} {LICENCE}(?: {short})?|{short})"
    published = r"(?: as published by the free software foundation(?: either)?)?"
    return rf"{full}{published}{_version(number)}|version {number}(?: 0)? of the {full}"


def _creative_commons() -> Iterator[tuple[str, str, str]]:
    words = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
    for kind in ("by nc sa", "by nc nd", "by nc", "by nd", "by sa", "by"):
        long = " ".join(words[k] for k in kind.split())
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            plain = number.replace(".", " ")
            name = rf"(?:(?:cc|creativecommons org licenses) {kind}|creative commons(?: {LICENCE})? {long}|{long})(?: {LICENCE})?(?: version| v)?[ .]?{plain}"
            yield f"cc_{kind.replace(' ', '_')}{number.removesuffix('.0').replace('.', '')}", f"CC-{kind.upper().replace(' ', '-')}-{number}", name


# Licences by name: identifier, licence and pattern of the name; where several fit, the first one counts.
NAMES: tuple[tuple[str, str, str], ...] = (
    ("apache2", "Apache-2.0", rf"apache(?: software)?(?: {LICENCE})?{_version('2')}"),
    ("apache11", "Apache-1.1", rf"apache(?: software)?(?: {LICENCE})?{_version('1 1')}"),
    ("mit0", "MIT-0", rf"mit 0|mit no attribution(?: {LICENCE})?"),
    ("mit", "MIT", rf"(?:mit|expat)(?: x11| expat)? {LICENCE}"),
    ("bsd0", "0BSD", rf"0bsd|(?:bsd )?(?:zero|0) clause bsd(?: {LICENCE})?|bsd (?:zero|0) clause(?: {LICENCE})?"),
    ("bsd4", "BSD-4-Clause", rf"(?:four|4) clause bsd(?: {LICENCE})?|(?:original|old) bsd {LICENCE}|bsd (?:four|4) clause(?: {LICENCE})?"),
    ("bsd3", "BSD-3-Clause", rf"(?:three|3) clause bsd(?: {LICENCE})?|(?:new|modified|revised) bsd {LICENCE}|bsd (?:three|3) clause(?: {LICENCE})?"),
    ("bsd2", "BSD-2-Clause", rf"(?:two|2) clause bsd(?: {LICENCE})?|(?:simplified|free) ?bsd {LICENCE}|bsd (?:two|2) clause(?: {LICENCE})?"),
    ("bsd", "BSD", rf"bsd(?: style)? {LICENCE}"),
    ("agpl3", "AGPL-3.0", _gnu("affero general public", "agpl", "3")),
    ("lgpl21", "LGPL-2.1", _gnu("(?:lesser|library) general public", "lgpl", "2 1")),
    ("lgpl3", "LGPL-3.0", _gnu("(?:lesser|library) general public", "lgpl", "3")),
    ("lgpl2", "LGPL-2.0", _gnu("(?:lesser|library) general public", "lgpl", "2")),
    ("gpl3", "GPL-3.0", _gnu("general public", "gpl", "3")),
    ("gpl2", "GPL-2.0", _gnu("general public", "gpl", "2")),
    ("gpl1", "GPL-1.0", _gnu("general public", "gpl", "1")),
    ("gfdl13", "GFDL-1.3", _gnu("free documentation", "g?fdl", "1 3")),
    ("gfdl12", "GFDL-1.2", _gnu("free documentation", "g?fdl", "1 2")),
    ("gfdl11", "GFDL-1.1", _gnu("free documentation", "g?fdl", "1 1")),
    ("agpl", "AGPL", rf"(?:gnu )?affero general public {LICENCE}|(?:gnu )?agpl"),
    ("lgpl", "LGPL", rf"(?:gnu )?(?:lesser|library) general public {LICENCE}|(?:gnu )?lgpl"),
    ("gpl", "GPL", rf"(?:gnu )?general public {LICENCE}|(?:gnu )?gpl"),
    ("mpl2", "MPL-2.0", rf"(?:mozilla public {LICENCE}|mpl){_version('2')}"),
    ("mpl11", "MPL-1.1", rf"(?:mozilla public {LICENCE}|mpl){_version('1 1')}"),
    ("epl2", "EPL-2.0", rf"(?:eclipse public {LICENCE}|epl){_version('2')}"),
    ("epl1", "EPL-1.0", rf"(?:eclipse public {LICENCE}|epl){_version('1')}"),
    ("eupl12", "EUPL-1.2", rf"(?:european union public {LICENCE}|eupl)(?: eupl)?{_version('1 2')}"),
    ("cddl11", "CDDL-1.1", rf"(?:common development and distribution {LICENCE}|cddl)(?: cddl)?{_version('1 1')}"),
    ("cddl1", "CDDL-1.0", rf"(?:common development and distribution {LICENCE}|cddl)(?: cddl)?{_version('1')}"),
    ("ofl11", "OFL-1.1", rf"(?:sil )?(?:open font {LICENCE}|ofl){_version('1 1')}"),
    ("boost", "BSL-1.0", rf"boost software {LICENCE}(?:{_version('1')})?|bsl 1 0"),
    ("artistic2", "Artistic-2.0", rf"artistic{_version('2')}"),
    ("artistic1", "Artistic-1.0", rf"artistic(?:{_version('1')}| {LICENCE})"),
    ("python2", "PSF-2.0", rf"(?:python software foundation|psf)(?: {LICENCE})?{_version('2')}|python software foundation {LICENCE}"),
    ("isc", "ISC", rf"isc {LICENCE}"),
    ("zlib", "Zlib", rf"zlib(?: libpng)? {LICENCE}"),
    ("unlicense", "Unlicense", r"the unlicense|unlicense(?=[\n.])"),
    ("wtfpl", "WTFPL", rf"do what the fuck you want to public {LICENCE}|wtfpl"),
    *_creative_commons(),
)
# Names that mean a licence only where one is expected.
SHORT = (("mit", "mit|expat"), ("bsd", "bsd"), ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"))
# Known phrases of notices and licence texts: identifier and pattern.
PHRASES: tuple[tuple[str, str], ...] = (
    ("apache2_use", rf"you may not use this file except in compliance with the {LICENCE}"),
    ("apache2_copy", rf"you may obtain a copy of the {LICENCE} at"),
    ("apache11_end", r"the end user documentation included with the redistribution"),
    ("boost_grant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying"),
    ("ofl_grant", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode_grant", r"permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files"),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc_grant", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("bsd0_grant", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib_grant", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it"),
    ("unlicense_grant", r"this is free and unencumbered software released into the public domain"),
    ("bsd_grant", r"redistribution and use in source and binary forms"),
    ("bsd_advert", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd_endorse", r"(?:may|to) be used to endorse or promote products derived from this software"),
    ("gpl_free", r"free software you can redistribute it and or modify it(?! under the terms of(?: version \d of)? the gnu)"),
    ("gpl_warranty", r"is distributed in the hope that it will be useful"),
    ("cc0", r"cc0\b|creative commons zero|this work is (?:in|dedicated to) the public domain"),
    ("copyright", rf"(?<=[\n.])copyright(?! (?:holders?|owners?|notices?|laws?|{LICENCE}|statements?|interests?|and|or|in|is|by)\b)(?= )"),
    ("reserved", r"all rights reserved(?=[\n.])"),
)
GNU = ("agpl3", "lgpl21", "lgpl3", "lgpl2", "gpl3", "gpl2", "gpl1", "agpl", "lgpl", "gpl")
_NAMED = {name: licence for name, licence, _ in NAMES}
# Rules in the order they are tried: the identifiers that must follow one another, and the licence they mean.
RULES: tuple[tuple[str, str], ...] = (
    ("apache2,apache2_use,apache2_copy", "Apache-2.0"),
    ("mit,mit_grant", "MIT"),
    ("mit0,mit_grant", "MIT-0"),
    ("mit0,copyright,mit_grant", "MIT-0"),
    ("mit_grant", "MIT"),
    # "All rights reserved" in front of a BSD grant belongs to that licence.
    *[
        (before + ids, licence)
        for ids, licence in (
            ("bsd_grant,apache11_end", "Apache-1.1"),
            ("bsd_grant,bsd_advert,bsd_endorse", "BSD-4-Clause"),
            ("bsd_grant,bsd_endorse", "BSD-3-Clause"),
            ("bsd_grant", "BSD-2-Clause"),
        )
        for before in ("reserved,", "")
    ],
    *[(f"{name},gpl_warranty", _NAMED[name]) for name in GNU],
    *[(name, licence) for name, licence, _ in NAMES],
    ("gpl_free,gpl_warranty", "GPL"),
    ("boost_grant", "BSL-1.0"),
    ("ofl_grant", "OFL-1.1"),
    ("unicode_grant", "Unicode-3.0"),
    ("isc_grant", "ISC"),
    ("bsd0_grant", "0BSD"),
    ("zlib_grant", "Zlib"),
    ("unlicense_grant", "Unlicense"),
    ("cc0", "CC0-1.0"),
    ("copyright,reserved", "all-rights-reserved"),
    ("reserved", "all-rights-reserved"),
)


def _any_name(prefix: str, expected: bool) -> str:
    """A pattern of all names, each a group named by ``prefix`` and its identifier; vague ones only where a name is ``expected``."""
    each = [f"(?P<{prefix}_{name}>(?:{pattern})\\b)" for name, _, pattern in NAMES if expected or name not in ("agpl", "lgpl", "gpl")]
    if expected:
        each += [rf"(?P<{prefix}s_{name}>(?:{pattern})(?=[\n.]| (?:or|and|at|with)\b))" for name, pattern in SHORT]
    return f"(?:{'|'.join(each)})"


def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace(" ", r"\s"))


_TERMS = r"(?:(?:either|any|one|both|of|the|a|an|terms|conditions|and|following|gnu)[ .]){0,8}?"
_GRANT = (
    r"(?<!\bnot )(?<!\ba work )(?:(?:dual )?(?:licensed|released|distributed|available|published|provided|free software you can redistribute it and or modify it)"
    rf" under |subject to |spdx {LICENCE} identifier |(?<=[\n.])(?<!this\n){LICENCE} (?:is )?|(?=creativecommons org))"
)
_DATE = r"(?: \d{1,2})?(?: [a-z]+ \d{4})?"
_FOUND = _compiled(
    rf"\b(?:{'|'.join(f'(?P<p_{name}>{pattern})' for name, pattern in PHRASES)}"
    rf"|{_GRANT}{_TERMS}{_any_name('g', True)}"
    # A heading, or an entry in a list of licences.
    rf"|(?<=[\n.])(?:(?:the|a|terms of the) )?{_any_name('h', False)}(?: (?:international|unported|universal|generic))?(?: public)?(?: {LICENCE})?{_DATE}(?=[\n.]| {LICENCE} (?:mit|apache)\b| https?\b))"
)
# Further licences named in one breath with the last.
_MORE = _compiled(rf"(?: {LICENCE})?(?: only| or later| or any later version)?(?: with(?: \w+){{1,4}} exception(?: \d+)*)? (?:and|or)(?: or)? {_TERMS}{_any_name('m', True)}")
# Tags part no phrase; those with the address of a licence stay.
_TAG = re.compile(r"<(?![^<>]{0,300}creativecommons)/?[a-z][^<>]{0,300}>")
# Anything between two words but a single space.
_GAP = re.compile(r"[\W_]{2,}|[^\w ]|_")
_STOP = re.compile(r"[.!?][^\w\s]*\s|[\n\r][^\w\n\r]*[\n\r]")
# A stop after one of these words, as before a list or a number, ends no sentence.
_OPEN = ("under", "of", "the", "a", "an", "either", "and", "following", "terms", "conditions", "v", "version", "licence", "license")
_END = re.compile(r"\." + "".join(rf"(?<!\b{word}\.)" for word in _OPEN))
# Sentences without any of these state nothing about a licence.
_HINT = _compiled(
    rf"{LICENCE}|creative ?commons|attribution |cc by|cc0|public domain|copyright|rights reserved|permission (?:is|to) |redistribut|advertising materials"
    r"|endorse|hope that it|\b(?:mit|expat|isc|zlib)(?:\n|$| (?:or|and|at|with)\b)|apache|artistic|bsd|gpl|fdl|\b(?:mit 0|mpl|epl|eupl|cddl|ofl|bsl|psf|wtfpl|unlicense)"
    r"|documentation included|unencumbered|free software"
)


def _mark(gap: re.Match) -> str:
    g = gap.group()
    if len(g) == 1:
        return "\n" if g in "\n\r" else " "
    return "." if _STOP.search(g) else "\n" if "\n" in g or "\r" in g else " "


def sentences(text: str) -> list[str]:
    """The normalised sentences of ``text``."""
    return _END.split(_GAP.sub(_mark, _TAG.sub("\n", text.lower())).strip(" \n."))


def sentence_identifiers(sentence: str) -> list[str]:
    """The identifiers of what a normalised sentence says about licences, in order."""
    if not _HINT.search(sentence):
        return []
    found, at, whole = [], 0, f".{sentence}."
    while m := _FOUND.search(whole, at):
        while m:
            found.append(m.lastgroup.split("_", 1)[1])
            at = m.end()
            m = _MORE.match(whole, at)
    return found


def identifiers(text: str) -> list[str]:
    """The identifiers of all sentences of ``text``, in order."""
    return [i for s in sentences(text) for i in sentence_identifiers(s)]


@lru_cache(10_000)
def apply_rules(ids: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """The licences that ``ids`` mean, in rule order and each once, and the identifiers no rule took."""
    # Each identifier stands between its own commas, so taking one out leaves its neighbours whole and apart.
    rest, found = f",{',,'.join(ids)},", {}
    for sequence, licence in RULES:
        pattern = f",{sequence.replace(',', ',,')},"
        if pattern in rest:
            found[licence] = None
            rest = rest.replace(pattern, ",|,")
    return list(found), [x for x in rest.split(",") if x not in ("", "|")]


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``sentence_ids`` in text order, ``licences`` found and ``leftover_ids`` no rule took.

    Every input row gives one row; a null or empty text, like one without a
    licence phrase, has empty arrays.  Licences come in rule order, each once;
    "or later" and "only" are not told apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.string())
        for b in batches:
            ids = [identifiers(t.as_py()) if t.is_valid else [] for t in b.column(1)]
            meant = [apply_rules(tuple(i)) for i in ids]
            columns = [pa.array(ids, lists), *(pa.array([m[k] for m in meant], lists) for k in (0, 1))]
            yield pa.record_batch([b.column(0), *columns], names=[key, "sentence_ids", "licences", "leftover_ids"])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias(f"{key} text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, sentence_ids array<string>, licences array<string>, leftover_ids array<string>")
