"""Regex rules for licence detection.

Each pattern is matched against lower-cased words joined by single spaces, so punctuation and line breaks are
ignored: "CC BY-NC 4.0" is normalised to ``cc by nc 4 0``. One literal word is marked as the ``<keyword>``, and the
rule is evaluated only where that word occurs. ``licence`` also matches ``license``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """The type of evidence a match provides. When matches overlap, the higher value takes priority."""

    HINT = 1
    NAME = 2
    NOTICE = 3
    WORDING = 4
    DENIAL = 5


CONFIDENCE = {
    Evidence.HINT: 0.5,
    Evidence.NAME: 0.8,
    Evidence.NOTICE: 0.95,
    Evidence.WORDING: 1.0,
    Evidence.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Rule:
    """A detection rule. Unlabelled rules only suppress others; a ``pinned`` label is reported even if suppressed."""

    label: str | None
    evidence: Evidence
    pattern: str
    pinned: bool = False

    def __post_init__(self):
        if len(re.findall(r"<(\w+)>", self.pattern)) != 1:
            raise ValueError(f"A signature needs exactly one <keyword>: {self.pattern}")

    @property
    def keyword(self) -> str:
        return re.search(r"<(\w+)>", self.pattern)[1]


BASE_RULES = (
    Rule("mit", Evidence.NOTICE, "under the <mit> license", pinned=True),
    Rule("apache-2", Evidence.NOTICE, "<apache> license version 2", pinned=True),
    Rule("cc-by-nc", Evidence.NOTICE, "<cc> by nc", pinned=True),
)

# Excerpts from the licence texts.
_WORDING_PATTERNS = """
mit            permission is <hereby> granted free of charge to any person obtaining a copy
mit            this permission notice shall be included in all copies or <substantial> portions of the software
mit            permission is <hereby> granted without written agreement and without licence or royalty fees
x11            shall not be used in <advertising> or otherwise to promote the sale use or other dealings
ncsa           to deal with the software without <restriction>
unicode        permission is <hereby> granted free of charge to any person obtaining a copy of (?:the unicode )?data
isc            distribute this software for any purpose with or without fee is <hereby> granted provided
0bsd           for any purpose with or without fee is <hereby> granted the software is provided
hpnd           its documentation for any purpose and without fee is <hereby> granted
hpnd           its documentation for any purpose is <hereby> granted without fee
hpnd           distribute this software for any purpose without fee is <hereby> granted
tcl            no written agreement licence or <royalty> fee is required for any of the authorized uses
postgresql     without fee and without a written agreement is <hereby> granted
bsl-1          permission is <hereby> granted free of charge to any person or organization obtaining
ofl            permission is <hereby> granted free of charge to any person obtaining a copy of the font software
ofl            a copy of the <font> software to use study copy merge embed
bsd            <redistribution> and use in source and binary forms with or without modification are permitted
bsd-2-clause   other <materials> provided with the distribution this software is provided
bsd-3-clause   may (?:not )?be used to <endorse> or promote products derived from this software
bsd-4-clause   all advertising materials <mentioning> features or use of this software must display
zlib           the origin of this software must not be <misrepresented>
libpng         the <png> reference library is supplied as is
ijg            based in part on the work of the independent <jpeg> group
openssl        this product includes software developed by the <openssl> project
oldap          the <openldap> foundation may revise this licence from time to time
php            this product includes <php> (?:software )?freely available from
psf-2          <psf> hereby grants licensee a nonexclusive royalty free world wide licence
sleepycat      must be <accompanied> by information on how to obtain complete source code
zpl            <redistributions> in source code must retain the accompanying copyright notice
artistic-1     maintains some <semblance> of artistic control over the development of the package
artistic-2     maintains some <artistic> control over the development of that package
apache-1.1     products derived from this software may not be called <apache>
apache-2       terms and conditions for use <reproduction> and distribution
unlicense      this is free and <unencumbered> software released into the public domain
cc0-1          has <waived> all copyright and related or neighbou?ring rights
cc0-1          <dedicated> all copyright and related and neighbou?ring rights
cc0-1          <affirmer> hereby overtly fully permanently irrevocably and unconditionally waives
mpl-2          if a copy of the <mpl> was not distributed with this file
beerware       you think this stuff is worth it you can buy me a <beer> in return
json           the software shall be used for good not <evil>
blessing       the author <disclaims> copyright to this source code
fsfap          are permitted in any medium without <royalty> provided the copyright notice
fsful          gives <unlimited> permission to copy (?:and or distribute|distribute and modify) it
perl           you can <redistribute> it and or modify it under the same terms as perl
proprietary    no part of this (?:publication|book|work|document|site) may be <reproduced>
proprietary    <unauthorized> (?:copying|reproduction|distribution)(?: \\w+){0,8} is (?:strictly )?prohibited
proprietary    <unauthorised> (?:copying|reproduction|distribution)(?: \\w+){0,8} is (?:strictly )?prohibited
proprietary    may not be published broadcast <rewritten> or redistributed
"""

# Notices that apply a licence to a work or reserve all rights.
_NOTICE_PATTERNS = """
all-rights-reserved  all rights <reserved>
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  tous droits <réservés>
all-rights-reserved  todos los derechos <reservados>
all-rights-reserved  todos os direitos <reservados>
all-rights-reserved  tutti i diritti (?:sono )?<riservati>
all-rights-reserved  alle rechten <voorbehouden>
all-rights-reserved  wszelkie prawa <zastrzeżone>
all-rights-reserved  alla rättigheter <förbehållna>
all-rights-reserved  все права <защищены>
mit            under the (?:terms of the )?<mit>(?: expat| x11)? licence
mit            (?:licensed|released|distributed|available) under <mit>
mit            licence(?: identifier)? <mit>
mit            opensource org licenses? <mit>
mit-0          (?:licence identifier )?<mit> (?:0|no attribution)
apache-2       <apache> org licenses license 2 0
public-domain  (?:released|placed|dedicated|put) (?:in|into|to) the public <domain>
public-domain  this (?:work|file|text|image|code|software|document) is in the public <domain>
public-domain  <creativecommons> org publicdomain mark 1 0
public-domain  dieses werk ist <gemeinfrei>
public-domain  (?:est|tombée?) dans le <domaine> public
public-domain  (?:es de|está en el) <dominio> público
cc0-1          <creativecommons> org publicdomain zero 1 0
cc0-1          <cc0> 1 0(?: universal)?
unlicense      <unlicense> org
proprietary    <proprietary> and confidential
proprietary    confidential and <proprietary>
gutenberg      under the terms of the project <gutenberg> licence
"""

# Licence names.
_NAME_PATTERNS = """
mit            <mit> (?:style )?licence
mit            <expat> licence
x11            <x11> licence
isc            <isc> licence
0bsd           <0bsd>
0bsd           zero clause <bsd>(?: licence)?
0bsd           <bsd> zero clause(?: licence)?
bsd            <bsd> (?:style )?licence
bsd-2-clause   (?:simplified|2 clause|two clause) <bsd>(?: licence)?
bsd-2-clause   <bsd> 2 clause
bsd-2-clause   <freebsd> licence
bsd-3-clause   (?:new|modified|revised|3 clause|three clause) <bsd>(?: licence)?
bsd-3-clause   <bsd> 3 clause
bsd-4-clause   (?:original|4 clause|four clause) <bsd>(?: licence)?
bsd-4-clause   <bsd> 4 clause
zlib           <zlib> (?:libpng )?licence
bsl-1          <boost> software licence
unlicense      the <unlicense>
wtfpl          <wtfpl>
beerware       <beerware>
cc0-1          <cc0>
cc0-1          creative <commons> zero
public-domain  public <domain> (?:mark|dedication)
psf-2          <python> software foundation licence
psf-2          <psf> licence
ruby           <ruby> licence
php            <php> licence
postgresql     <postgresql> licence
openssl        <openssl> licence
oldap          <openldap> public licence
curl           <curl> licence
vim            <vim> licence
ncsa           <ncsa> open source licence
unicode        <unicode> (?:inc )?licence(?: agreement)?
w3c            <w3c> (?:software|document)(?: and document)?(?: notice and)? licence
sleepycat      <sleepycat> licence
ms-pl          <microsoft> public licence
ms-rl          microsoft <reciprocal> licence
upl-1          universal <permissive> licence
blueoak-1      blue <oak> model licence
nasa           <nasa> open source agreement
cpal-1         common public <attribution> licence
odbl-1         open <database> licence
odc-by-1       open data <commons> attribution licence
pddl-1         public <domain> dedication and licence
pddl-1         <pddl>
cdla           <cdla> (?:permissive|sharing)
ogl-uk         open government <licence>
etalab-2       licence <ouverte>
dl-de          <datenlizenz> deutschland
lal            licence art <libre>
busl-1.1       business source <license>
elastic-2      <elastic> licence
sspl-1         server side public <license>
commons-clause <commons> clause
polyform       <polyform> (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic    <hippocratic> licence
openrail       <openrail>
gutenberg      project <gutenberg> (?:tm )?licence
"""

# Hints that usage terms apply, without identifying a specific licence.
_HINT_PATTERNS = """
copyright         <copyright>(?: c| ©)? (?:19|20)\\d\\d
copyright         protected by <copyright>
copyright         <urheberrechtlich> geschützt
copyleft          <copyleft>
creative-commons  creative <commons>
creative-commons  some rights <reserved>
public-domain     (?:is|are) (?:in the )?public <domain>
eula              <eula>
eula              end user <license> agreement
non-commercial    for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only
non-commercial    for (?:personal (?:and )?)?<noncommercial> (?:use|purposes) only
permission-only   <reprinted> (?:with|by) permission
permission-only   <reproduced> (?:with|by) (?:kind )?permission
"""

# Versioned licence families: (label, abbreviation, full name pattern, versions).
_FAMILIES = (
    ("apache", "apache", "<apache> (?:software )?licence", "1.0 1.1 2.0"),
    ("gpl", "gpl", "<gnu> (?:general )?public licence", "1.0 2.0 3.0"),
    (
        "lgpl",
        "lgpl",
        "<gnu> (?:lesser|library) (?:general )?public licence",
        "2.0 2.1 3.0",
    ),
    ("agpl", "agpl", "(?:gnu )?<affero> (?:general public licence|gpl)", "1.0 3.0"),
    ("gfdl", "gfdl", "<gnu> free documentation licence", "1.1 1.2 1.3"),
    ("mpl", "mpl", "<mozilla> public licence", "1.0 1.1 2.0"),
    ("epl", "epl", "<eclipse> public licence", "1.0 2.0"),
    ("eupl", "eupl", "european union public <licence>", "1.0 1.1 1.2"),
    ("cddl", "cddl", "common development and distribution <license>", "1.0 1.1"),
    ("afl", "afl", "academic free <license>", "2.0 2.1 3.0"),
    ("osl", "osl", "open software <license>", "2.0 2.1 3.0"),
    ("ecl", "ecl", "educational community <license>", "1.0 2.0"),
    ("apsl", "apsl", "apple public source <license>", "1.0 2.0"),
    ("ofl", "ofl", "open <font> licence", "1.0 1.1"),
    ("lppl", "lppl", "<latex> project public licence", "1.2 1.3"),
    ("zpl", "zpl", "<zope> public licence", "2.0 2.1"),
    (
        "artistic",
        "artistic",
        "(?:perl|under the(?: terms of the)?) <artistic> licence",
        "1.0 2.0",
    ),
    ("cecill", "cecill", "<cecill>(?: free software)? licence", "2.0 2.1"),
)
# Abbreviations that identify a licence even without a version.
_UNAMBIGUOUS_ABBREVIATIONS = ("gpl", "lgpl", "agpl", "gfdl", "eupl", "cddl", "lppl")
_OR_LATER = r"(?:of the licence |dated \w+ \w+ )?or (?:at your option )?(?:any )?(?:later|newer)"

_CC_ELEMENTS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_DENIAL_PREFIX = "(?:not|no longer|never) (?:licensed|released|distributed|available|covered) (?:under|by) (?:the |an? )?"


def _parse_rules(table: str, evidence: Evidence) -> Iterator[Rule]:
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        yield _make_rule(label, evidence, pattern)


def _make_rule(label: str | None, evidence: Evidence, pattern: str) -> Rule:
    return Rule(label, evidence, re.sub(r"licence(?!>)", "licen[cs]e", pattern))


def _versioned_label(label: str, version: str) -> str:
    return f"{label}-{version.removesuffix('.0')}"


def _family_rules(label: str, abbrev: str, name: str, versions: str) -> Iterator[Rule]:
    is_unambiguous = abbrev in _UNAMBIGUOUS_ABBREVIATIONS
    for version in versions.split():
        major, minor = version.split(".")
        minor_pattern = f" {minor}" if minor != "0" else "(?: 0)?"
        version_pattern = f"(?:version |v |v)?{major}{minor_pattern}"
        publisher_pattern = (
            "(?: as published by the free software foundation)?(?: either| in| under)?"
        )
        patterns = [f"{name}(?: {abbrev})?{publisher_pattern} {version_pattern}"]
        if is_unambiguous:
            patterns += [
                f"<{abbrev}> {version_pattern}",
                f"<{abbrev}v{major}>{minor_pattern}",
                f"version {major}{minor_pattern} of the {name}",
            ]
        else:
            patterns += [f"<{abbrev}> v?{major} {minor}"]
        for pattern in patterns:
            if is_unambiguous:
                yield _make_rule(
                    f"{_versioned_label(label, version)}-or-later",
                    Evidence.NOTICE,
                    f"{pattern} {_OR_LATER}",
                )
            yield _make_rule(_versioned_label(label, version), Evidence.NOTICE, pattern)
    yield _make_rule(label, Evidence.NAME, name)
    if is_unambiguous:
        yield _make_rule(label, Evidence.NAME, f"<{abbrev}>")


def _creative_commons_rules(elements: tuple[str, ...]) -> Iterator[Rule]:
    label = "-".join(["cc", "by", *elements])
    code = " ".join(["by", *elements])
    full_name = " ".join(
        ["attribution", *(_CC_ELEMENTS[element] for element in elements)]
    )
    patterns = (
        f"<cc> {code}",
        f"creative <commons> (?:{full_name}|{code})",
        f"<creativecommons> org licenses {code}",
    )
    for pattern in patterns:
        for version in _CC_VERSIONS:
            yield _make_rule(
                _versioned_label(label, version),
                Evidence.NOTICE,
                f"{pattern}(?: licence)? {version.replace('.', ' ')}",
            )
        yield _make_rule(label, Evidence.NOTICE, pattern)
    title = full_name.replace("attribution", "<attribution>")
    for version in _CC_VERSIONS:
        edition = f"{version.replace('.', ' ')} (?:generic|unported|international)"
        yield _make_rule(
            _versioned_label(label, version), Evidence.NOTICE, f"{title} {edition}"
        )


# Order matters: the earlier rule wins ties between matches with the same priority and span.
RULES: tuple[Rule, ...] = (
    *BASE_RULES,
    *(
        _make_rule(None, Evidence.DENIAL, f"{_DENIAL_PREFIX}<{name}>")
        for name in ("mit", "apache", "bsd", "gnu", "gpl", "cc")
    ),
    _make_rule(None, Evidence.DENIAL, f"{_DENIAL_PREFIX}creative <commons>"),
    _make_rule(
        None, Evidence.DENIAL, "not (?:\\w+ )?(?:in|into|to) the public <domain>"
    ),
    *_parse_rules(_WORDING_PATTERNS, Evidence.WORDING),
    *_parse_rules(_NOTICE_PATTERNS, Evidence.NOTICE),
    *(rule for family in _FAMILIES for rule in _family_rules(*family)),
    *(rule for elements in _CC_VARIANTS for rule in _creative_commons_rules(elements)),
    *_parse_rules(_NAME_PATTERNS, Evidence.NAME),
    *_parse_rules(_HINT_PATTERNS, Evidence.HINT),
)
