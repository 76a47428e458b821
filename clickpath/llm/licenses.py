"""Scanning texts for licence notices with ordered signature rules.

Texts are reduced to their lower-case words.  Rules are regular expressions over
them, each with a keyword, a label and a priority.  A rule only runs on texts
that contain its keyword.  Where one detection lies within another of at least
its priority, it is suppressed, so "Apache License 2.0" is not also reported as
"Apache".  Rules marked ``always`` state a phrase's presence and stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickpath.llm.batches import map_rows


class Rule(NamedTuple):
    label: str
    pattern: str
    keyword: str
    priority: int = 3
    always: bool = False


class Detection(NamedTuple):
    start: int  # in words, from 0
    end: int
    rule: Rule


#: Phrases that are reported wherever they stand.
PHRASES = (
    Rule("cc-by", "cc by", "cc", 1, True),
    Rule("gpl", "general public license", "public", 1, True),
    Rule("reserved", "all rights reserved", "reserved", 1, True),
)

#: "General Public License" where it isn't the end of another licence's name.
GPL = "(?<!affero )(?<!lesser )(?<!library )general public license"
#: A version 2 that isn't 2.1.
TWO = "2(?: 0)?(?! 1(?![^ ]))"

#: Licence label: (pattern of its name in words, keyword).
NAMES = {
    "0bsd": ("zero clause bsd", "bsd"),
    "afl-3.0": ("academic free(?: license)?(?: version| ?v)? ?3(?: 0)?", "academic"),
    "agpl-3.0": (r"(?:gnu )?(?:affero general public license|agpl)(?: version| ?v)? ?3(?: 0)?", "agpl|affero|agplv3|agpl3"),
    "apache-1.1": ("apache(?: software)?(?: license)?(?: version| ?v)? ?1 1", "apache|apachev1"),
    "apache-2.0": ("apache(?: software)?(?: license)?(?: version| ?v)? ?2(?: 0)?", "apache|apachev2|apache2"),
    "artistic-2.0": ("artistic(?: license)?(?: version| ?v)? ?2(?: 0)?", "artistic"),
    "beerware": ("beer ?ware", "beerware|beer"),
    "bsd-2-clause": ("(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)", "bsd|freebsd"),
    "bsd-3-clause": ("(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)", "bsd"),
    "bsd-4-clause": ("(?:original bsd|bsd 4 clause|4 clause bsd)", "bsd"),
    "bsl-1.0": ("boost software(?: license)?(?: version| ?v)?(?: 1 0)?", "boost"),
    "busl-1.1": ("business source license(?: 1 1)?", "business"),
    "cc0-1.0": ("(?:cc0|creative commons zero)(?: 1 0)?", "cc0|commons"),
    "cc-by-4.0": ("(?:cc by|creative commons attribution) 4 0", "cc|commons"),
    "cc-by-sa-4.0": ("(?:cc by sa|creative commons attribution share ?alike)(?: 4 0)?", "cc|commons"),
    "cc-by-nc-4.0": ("(?:cc by nc|creative commons attribution non ?commercial)(?: 4 0)?", "cc|commons"),
    "cc-by-nd-4.0": ("(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: 4 0)?", "cc|commons"),
    "cc-by-nc-sa-4.0": ("(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: 4 0)?", "cc|commons"),
    "cc-by-nc-nd-4.0": ("(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: 4 0)?", "cc|commons"),
    "cddl-1.0": ("(?:common development and distribution license|cddl)(?: 1 0)?", "cddl|distribution"),
    "cecill-2.1": ("cecill(?: free software)?(?: license)?(?: 2 1)?", "cecill"),
    "cpl-1.0": ("common public license(?: 1 0)?", "common"),
    "ecl-2.0": ("educational community(?: license)?(?: 2 0)?", "educational"),
    "epl-1.0": ("eclipse public(?: license)?(?: version| ?v)? ?1(?: 0)?", "eclipse"),
    "epl-2.0": ("eclipse public(?: license)?(?: version| ?v)? ?2(?: 0)?", "eclipse"),
    "eupl-1.2": ("(?:european union public licen[cs]e|eupl)(?: version| ?v)?(?: ?1 2)?", "eupl|european|euplv1"),
    "gfdl-1.3": ("gnu free documentation(?: license)?(?: 1 3)?", "documentation"),
    "gpl-2.0": (f"(?:gnu )?(?:{GPL}|gpl)(?: version| ?v)? ?2(?: 0)?", "gpl|public|gplv2|gpl2"),
    "gpl-3.0": (f"(?:gnu )?(?:{GPL}|gpl)(?: version| ?v)? ?3(?: 0)?", "gpl|public|gplv3|gpl3"),
    "isc": ("isc", "isc"),
    "lgpl-2.0": (f"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| ?v)? ?{TWO}", "lgpl|lesser|library|lgplv2|lgpl2"),
    "lgpl-2.1": ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: version| ?v)? ?2 1", "lgpl|lesser|library|lgplv2|lgpl2"),
    "lgpl-3.0": ("(?:gnu )?(?:lesser general public license|lgpl)(?: version| ?v)? ?3(?: 0)?", "lgpl|lesser|lgplv3|lgpl3"),
    "lppl-1.3": ("latex project public(?: license)?(?: 1 3)?", "latex"),
    "mit": ("(?:mit|expat|x11)", "mit|expat|x11"),
    "mit-0": ("mit no attribution", "mit"),
    "mpl-1.1": ("mozilla public(?: license)?(?: version| ?v)? ?1 1", "mozilla"),
    "mpl-2.0": ("(?:mozilla public(?: license)?|mpl)(?: version| ?v)? ?2(?: 0)?", "mozilla|mpl|mplv2|mpl2"),
    "ms-pl": ("microsoft public", "microsoft"),
    "ms-rl": ("microsoft reciprocal", "microsoft"),
    "ncsa": ("(?:university of illinois|ncsa)(?: open source)?", "ncsa|illinois"),
    "odbl-1.0": ("(?:open database|odbl)", "odbl|database"),
    "ofl-1.1": ("(?:sil )?open font(?: license)?(?: 1 1)?", "font"),
    "openssl": ("openssl", "openssl"),
    "osl-3.0": ("open software(?: license)?(?: version| ?v)? ?3(?: 0)?", "software"),
    "php-3.01": ("php(?: license)? 3 01", "php"),
    "postgresql": ("postgresql", "postgresql"),
    "psf-2.0": ("python software foundation(?: license)?(?: 2 0)?", "python"),
    "unlicense": ("unlicense", "unlicense"),
    "upl-1.0": ("universal permissive(?: license)?(?: 1 0)?", "universal"),
    "wtfpl": ("(?:wtfpl|do what the fuck you want to)", "wtfpl|fuck"),
    "zlib": ("zlib(?: libpng)?", "zlib"),
    "zpl-2.1": ("zope public(?: license)?(?: 2 1)?", "zope"),
}



def _versioned(full: str, major: str, minor: str = "0", short: str = "") -> str:
    """A licence's full name with its version, or its short name with one that can't be a mere number."""
    number = f"{major}(?: {minor})?" if minor == "0" or short else f"{major} {minor}"
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    forms = [f"{full}{publisher}(?: version| ?v)? ?{number}", f"version {number} of the {full}"]
    if short:
        forms.append(f"{short}(?:(?: version| ?v) ?{number}| ?{major} {minor})")
    return f"(?:{'|'.join(forms)})"


#: Names that state a licence without any words around them.
ALONE = {
    "afl-3.0": _versioned("academic free license", "3"),
    "agpl-3.0": _versioned("(?:gnu )?affero general public license", "3", short="agpl"),
    "apache-1.1": _versioned("apache(?: software)? license", "1", "1"),
    "apache-2.0": _versioned("apache(?: software)? license", "2"),
    "artistic-2.0": _versioned("artistic license", "2"),
    "bsd-2-clause": "(?:bsd 2 clause|2 clause bsd)",
    "bsd-3-clause": "(?:bsd 3 clause|3 clause bsd)",
    "bsd-4-clause": "(?:bsd 4 clause|4 clause bsd)",
    "epl-1.0": _versioned("eclipse public license", "1"),
    "epl-2.0": _versioned("eclipse public license", "2"),
    "gpl-2.0": _versioned(f"(?:gnu )?{GPL}", "2", short="(?:gnu )?gpl"),
    "gpl-3.0": _versioned(f"(?:gnu )?{GPL}", "3", short="(?:gnu )?gpl"),
    "lgpl-2.0": f"(?:gnu )?(?:(?:lesser|library) general public license(?: as published by the free software foundation)?(?: either)?|lgpl)"
                f"(?: version| ?v)? ?{TWO}",
    "lgpl-2.1": _versioned("(?:gnu )?(?:lesser|library) general public license", "2 1", "0", short="(?:gnu )?lgpl")
                .replace("2 1 0", "2 1"),
    "lgpl-3.0": _versioned("(?:gnu )?lesser general public license", "3", short="(?:gnu )?lgpl"),
    "mpl-1.1": _versioned("mozilla public license", "1", "1"),
    "mpl-2.0": _versioned("mozilla public license", "2", short="mpl"),
    "osl-3.0": _versioned("open software license", "3"),
    "php-3.01": _versioned("php license", "3", "01"),
} | {label: NAMES[label][0] for label in (
    "0bsd", "busl-1.1", "cc0-1.0", "cc-by-4.0", "cc-by-sa-4.0", "cc-by-nc-4.0", "cc-by-nd-4.0", "cc-by-nc-sa-4.0",
    "cc-by-nc-nd-4.0", "cddl-1.0", "cpl-1.0", "eupl-1.2", "unlicense", "wtfpl")}

#: Names without a version, for notices that give none or one that isn't known.
UNVERSIONED = {
    "agpl": ("(?:gnu )?(?:affero general public license|agpl)", "affero|agpl"),
    "apache": ("apache(?: software)? license", "apache"),
    "artistic": ("artistic license", "artistic"),
    "bsd": ("bsd(?: style)? license", "bsd"),
    "epl": ("eclipse public license", "eclipse"),
    "lgpl": ("(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lesser|library|lgpl"),
    "mpl": ("mozilla public license", "mozilla"),
}

#: How a notice names its licence: (words before, words after, priority).
NOTICES = (
    ("spdx license identifier ", "", 6),
    ("(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of (?:the |an? )?)?", "(?: licen[cs]e)?", 5),
    ("subject to (?:the )?(?:terms of (?:the )?)?", "(?: licen[cs]e)?", 5),
    ("", " licen[cs]e", 4),
    ("licen[cs]e ", "", 4),
)

#: Wordings from the licences' own texts, and notices about use that name no licence.
OTHERS = (
    Rule("public-domain", "(?:in|into|to) the public domain", "domain", 4),
    Rule("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby", 5),
    Rule("isc", "permission to use copy modify and or distribute this software for any purpose", "permission", 5),
    Rule("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license", "writing", 5),
    Rule("artistic-2.0", "copyright holder under which a given free software package may be copied", "package", 5),
    Rule("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy", "organization", 5),
    Rule("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain", "deed", 5),
    Rule("epl", "the accompanying program is provided under the terms of this eclipse public license", "accompanying", 5),
    Rule("gnu", "everyone is permitted to copy and distribute verbatim copies of this license document", "verbatim", 5),
    Rule("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla", 6),
    Rule("ofl-1.1", "the goals of the open font license ofl are to stimulate worldwide development", "ofl", 5),
    Rule("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee", "fee", 5),
    Rule("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 5),
    Rule("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document", "verbatim", 5),
    Rule("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "arising", 5),
    Rule("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 5),
    Rule("proprietary", "(?:proprietary and confidential|confidential and proprietary)", "proprietary", 4),
    Rule("copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", "copyright", 2),
    Rule("no-reuse", "(?:no part of this|may not be reproduced|without (?:the )?(?:prior )?written permission)", "part|reproduced|written", 3),
    Rule("non-commercial", "for (?:personal|non ?commercial) use only", "only", 3),
)


def rules() -> tuple[Rule, ...]:
    """Phrases, then every licence name in every form of notice, names alone, names without version, and wordings."""
    named = (Rule(label, f"{before}{name}{after}", keyword, priority)
             for label, (name, keyword) in NAMES.items() for before, after, priority in NOTICES)
    alone = (Rule(label, pattern, NAMES[label][1], 4) for label, pattern in ALONE.items())
    unversioned = (Rule(label, pattern, keyword, 3) for label, (pattern, keyword) in UNVERSIONED.items())
    return (*PHRASES, *named, *alone, *unversioned, *OTHERS)


_SEPARATORS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().lower().translate(_SEPARATORS).split()


class Scanner:
    def __init__(self, given: Iterable[Rule] = ()):
        self._by_keyword = defaultdict(list)
        for number, rule in enumerate(tuple(given) or rules()):
            compiled = re.compile(rf"(?<![^ ]){rule.pattern}(?![^ ])".encode())
            for keyword in rule.keyword.split("|"):
                self._by_keyword[keyword.encode()].append((number, rule, compiled))

    def detect(self, words: list[bytes]) -> list[Detection]:
        """Detections that no other one suppresses, by place."""
        present = self._by_keyword.keys() & set(words)
        if not present:
            return []
        line = b" ".join(words)
        found = []
        for _, rule, pattern in sorted({x[0]: x for k in present for x in self._by_keyword[k]}.values(), key=lambda x: x[0]):
            seen = at = 0  # spaces before a match are the words before it
            for match in pattern.finditer(line):
                at += line.count(b" ", seen, match.start())
                seen = match.start()
                found.append(Detection(at, at + match[0].count(b" ") + 1, rule))
        return unsuppressed(found)


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie within another of at least their priority.

    Of two with the same place and priority the earlier rule stays.  Rules marked
    ``always`` neither suppress nor are suppressed.
    """
    kept, reach = [], {}
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.rule.priority)):
        if not d.rule.always:
            if any(end >= d.end for priority, end in reach.items() if priority >= d.rule.priority):
                continue
            reach[d.rule.priority] = max(d.end, reach.get(d.rule.priority, 0))
        kept.append(d)
    return kept


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its licence notices.

    ``n_words``; ``detections`` (label, start and end in words, priority, always),
    by place.  NULL and empty texts have no words and no detections.
    """
    scanner = Scanner()

    def of(ids, texts):
        for i, text in zip(ids, texts):
            words = words_of(text)
            yield i, len(words), [
                {"label": d.rule.label, "start": d.start, "end": d.end, "priority": d.rule.priority, "always": d.rule.always}
                for d in scanner.detect(words)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), of, f"`{id_col}` {kind}, n_words long, detections "
                    "array<struct<label:string,start:long,end:long,priority:int,always:boolean>>")
