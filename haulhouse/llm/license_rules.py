"""Signature rules for the license scanner.

Each pattern is a regular expression over normalized text: runs of digits and letters, with A to Z lowercased,
joined by single spaces. For example, "Apache-2.0" becomes ``apache 2 0``. Patterns match on word boundaries.
A rule's keywords must appear in every match. They act as a prefilter: the pattern only runs on texts that contain
all of them, so rare keywords work best.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. ``priority`` (1 to 100) is the confidence that ``label`` applies to a matching text."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


def _build_rules(priority: int, *rows: tuple[str, str, str]) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, tuple(keywords.split()), pattern, priority)
        for label, keywords, pattern in rows
    )


_VERSION_PREFIX = "(version |ver |v |v)?"
_LICENSE = "licen[sc]e"
_WORD_GAP = "([^ ]+ ){0,8}?"
_SPDX = "spdx license identifier"
_FSF = f"(as published by the free software foundation (either )?)?{_VERSION_PREFIX}"
_LICENSED_UNDER = "(licen[sc]ed|released|distributed|available|published|provided) under (the terms of )?(the |a |an )?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(s|atives|ative works)"
_SA = "share ?alike"

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _build_rules(
    100,
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX} agpl 3 0( only| or later)?"),
    ("apache-1.1", "spdx apache", f"{_SPDX} apache 1 1"),
    ("apache-2.0", "spdx apache", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", f"{_SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx busl", f"{_SPDX} busl 1 1"),
    ("cc-by", "spdx cc", f"{_SPDX} cc by [1-4] [05]"),
    ("cc-by-nc", "spdx nc", f"{_SPDX} cc by nc [1-4] [05]"),
    ("cc-by-sa", "spdx cc", f"{_SPDX} cc by sa [1-4] [05]"),
    ("cc0", "spdx cc0", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx cddl", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx epl", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx epl", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx eupl", f"{_SPDX} eupl 1 [0-2]"),
    ("gfdl", "spdx gfdl", f"{_SPDX} gfdl 1 [1-3]( only| or later)?"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX} gpl 2 0( only| or later)?"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX} gpl 3 0( only| or later)?"),
    ("isc", "spdx isc", f"{_SPDX} isc"),
    ("lgpl-2.0", "spdx lgpl", f"{_SPDX} lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX} lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "spdx lgpl", f"{_SPDX} lgpl 3 0( only| or later)?"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("ofl", "spdx ofl", f"{_SPDX} ofl 1 [01]"),
    ("unlicense", "spdx unlicense", f"{_SPDX} unlicense"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
)

# Excerpts from the license texts.
_LICENSE_TEXT_RULES = _build_rules(
    95,
    (
        "0bsd",
        "hereby fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "agpl-3.0",
        "affero",
        "gnu affero general public license is a free copyleft license",
    ),
    (
        "apache-1.1",
        "apache foundation",
        "includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic-1.0",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse neither",
        f"neither the name of {_WORD_GAP}nor the names of {_WORD_GAP}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    (
        "gpl-2.0",
        "licenses freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "gnu copyleft",
        "gnu general public license is a free copyleft license",
    ),
    (
        "isc",
        "hereby fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "lgpl-2.1",
        "lesser designated",
        "lesser general public license applies to some specially designated software",
    ),
    (
        "lgpl-3.0",
        "lesser incorporates",
        "gnu lesser general public license incorporates the terms and conditions",
    ),
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "ofl",
        "font sold",
        f"neither the font software nor any of its individual components {_WORD_GAP}may be sold by itself",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "hereby fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where licenses are published.
_URL_RULES = _build_rules(
    85,
    ("agpl", "gnu agpl", "gnu org licenses agpl"),
    ("agpl-3.0", "gnu agpl", "gnu org licenses agpl 3 0"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource apache", "opensource org licenses? apache 2 0"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons nc", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons nc", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (v20|2 0)"),
    ("gfdl", "gnu fdl", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu gpl", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource isc", "opensource org licenses? isc"),
    ("lgpl", "gnu lgpl", "gnu org licenses lgpl"),
    ("lgpl-2.1", "gnu lgpl", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-1.1", "mozilla mpl", "mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# License names with a version or variant, and explicit license notices.
_NOTICE_RULES = _build_rules(
    75,
    ("afl-3.0", "academic", f"academic free {_LICENSE} (afl )?{_VERSION_PREFIX}3 0"),
    ("agpl-3.0", "affero", f"(gnu )?affero general public {_LICENSE} {_FSF}3( 0)?"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2( 0)? licen[sc]ed?"),
    ("apache-2.0", "apache under", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2( 0)?"),
    ("artistic-1.0", "perl", "under the same terms as perl itself"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("bsd-2-clause", "bsd", "((2|two) clause|simplified) bsd|bsd (2|two) clause"),
    (
        "bsd-3-clause",
        "bsd",
        f"(3|three) clause bsd|bsd (3|three) clause|(new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(4|four) clause bsd|bsd (4|four) clause|original bsd {_LICENSE}",
    ),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business source",
        f"business source {_LICENSE}( {_VERSION_PREFIX}1 1)?",
    ),
    ("cc-by", "cc", f"cc by ([1-4] [05]|{_LICENSE})"),
    ("cc-by", "commons attribution", _CC),
    ("cc-by", "namensnennung", "creative commons (lizenz )?namensnennung"),
    ("cc-by", "commons", "creative commons (atribución|reconocimiento)"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    (
        "cc-by-nc",
        "commons attribution",
        f"{_CC} ({_NC}|pas d[ ’]utilisation commerciale)",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "creative commons (lizenz )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "cc nc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{_CC} ({_ND}|pas de modification)"),
    ("cc-by-sa", "cc", "cc by sa"),
    (
        "cc-by-sa",
        "commons attribution",
        f"{_CC} ({_SA}|partage dans les mêmes conditions)",
    ),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons (lizenz )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0", "cc0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0", "commons zero", "creative commons zero"),
    ("cecill", "cecill", f"cecill ([bc]|{_VERSION_PREFIX}2( [01])?|{_LICENSE})"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1 [0-2]|under the eupl"),
    ("gpl-1.0", "general public", f"(gnu )?general public {_LICENSE} {_FSF}1( 0)?"),
    (
        "gpl-2.0",
        "general public",
        f"(gnu )?general public {_LICENSE} (gpl )?{_FSF}2( 0)?",
    ),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2( 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-3.0",
        "general public",
        f"(gnu )?general public {_LICENSE} (gpl )?{_FSF}3( 0)?",
    ),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3( 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.0",
        "general public",
        f"(gnu )?(library|lesser) general public {_LICENSE} {_FSF}2( 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(gnu )?lesser general public {_LICENSE} (lgpl )?{_FSF}2 1",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"(gnu )?lesser general public {_LICENSE} (lgpl )?{_FSF}3( 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3( 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("mit", "under mit", f"{_LICENSED_UNDER}mit( x11| expat)? {_LICENSE}"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "sous licence", "sous (la )?licence mit"),
    ("mit", "licencia", "bajo (la )?licencia mit"),
    ("mit-0", "attribution mit", "mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    (
        "osl-3.0",
        "open software",
        f"open software {_LICENSE} (osl )?{_VERSION_PREFIX}3 0",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (copying|reproduction|distribution) {_WORD_GAP}prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (book|publication|document|work) may be reproduced",
    ),
    (
        "public-domain",
        "domain public",
        "(released|placed|dedicated) (in|into|to) the public domain",
    ),
)

# The three most common license names. Reports count these mentions regardless of overlapping detections.
COMMON_NAME_RULES = _build_rules(
    50,
    ("mit", "license mit", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "license general", "general public license"),
)

# Other unversioned license names.
_NAME_RULES = _build_rules(
    50,
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(gnu )?affero (general public {_LICENSE}|gpl)"),
    ("apache", "apache", f"apache (software {_LICENSE}|licence)"),
    ("artistic", "perl artistic", f"perl artistic {_LICENSE}"),
    ("bsd", "bsd", "bsd (style )?licen[sc]ed?"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cdla", "community agreement", f"community data {_LICENSE} agreement"),
    ("cpl", "common public", f"common public {_LICENSE}"),
    (
        "creative-commons",
        "commons",
        f"creative commons ({_LICENSE}|lizenz)|(licence|licencia) creative commons",
    ),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("gfdl", "gnu documentation", f"gnu free documentation {_LICENSE}"),
    ("gpl", "gnu", f"gnu (gpl|public {_LICENSE}|general public licence)"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lgpl", "general public", f"(gnu )?(lesser|library) general public {_LICENSE}"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "licensed mit", "mit licensed"),
    ("mit", "licence mit", "mit licence"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl", "database open", f"open database {_LICENSE}"),
    ("odc-by", "commons data", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font open", f"(sil )?open font {_LICENSE}"),
    ("ogl", "government open", f"open government {_LICENSE}"),
    ("openrail", "openrail", "openrail( m)?"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python foundation", f"python software foundation {_LICENSE}"),
    ("sspl", "server side", f"server side public {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (software|document|software and document) (notice and )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

# Rights-reserved boilerplate. It also precedes many open licenses, so it is only a weak signal.
_RIGHTS_RESERVED_RULES = _build_rules(
    30,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eé]serv[eé]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("eula", "agreement user", f"end user {_LICENSE} agreement"),
    (
        "no-model-training",
        "train",
        "(may|must|shall) not be used to train (ai|artificial intelligence|any models?)",
    ),
    ("non-commercial", "only", f"for (personal (and |or )?)?{_NC} (use|purposes) only"),
    ("research-only", "research", "for (academic )?research (use|purposes) only"),
)

RULES = (
    _SPDX_TAG_RULES
    + _LICENSE_TEXT_RULES
    + _URL_RULES
    + _NOTICE_RULES
    + COMMON_NAME_RULES
    + _NAME_RULES
    + _RIGHTS_RESERVED_RULES
)
