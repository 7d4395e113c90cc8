"""Hand-written rules for detecting licences and usage restrictions.

Each rule has a label, prefilter keywords and a regular expression. Patterns match against
lower-case words separated by single spaces, so "CC BY-NC 4.0" becomes "cc by nc 4 0". Every
match must contain one of the rule's keywords as a whole word.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Overlaps are resolved by highest ``priority``, then by earliest rule."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


_PATTERN_MACROS = {
    "LICENSED": "(?:licen[sc]ed|released|distributed|available|published|provided)",
    "LICENSE": "licen[sc]e",
    "UNDER": "under (?:the terms of )?(?:the |an? )?",
    "VER": "(?:version |ver |v ?)?",
    "SPDX": "spdx license identifier",
    "WORD": "[^<>]+",
    "NONCOMMERCIAL": "non ?commercial",
    "NODERIVS": "no ?deriv(?:s|atives|ative works)",
    "SHAREALIKE": "share ?alike",
}

# Machine-readable SPDX identifiers and negated licence statements.
_DECLARATION_RULES = """
mit            spdx       SPDX mit
mit-0          spdx       SPDX mit 0
apache-2       spdx       SPDX apache 2 0
bsd-2          spdx       SPDX bsd 2 clause
bsd-3          spdx       SPDX bsd 3 clause
gpl-2          spdx       SPDX gpl 2 0(?: only| or later)?
gpl-3          spdx       SPDX gpl 3 0(?: only| or later)?
lgpl-2.1       spdx       SPDX lgpl 2 1(?: only| or later)?
lgpl-3         spdx       SPDX lgpl 3 0(?: only| or later)?
agpl-3         spdx       SPDX agpl 3 0(?: only| or later)?
mpl-2          spdx       SPDX mpl 2 0
epl-2          spdx       SPDX epl 2 0
isc            spdx       SPDX isc
zlib           spdx       SPDX zlib
unlicense      spdx       SPDX unlicense
boost-1        spdx       SPDX bsl 1 0
busl-1.1       spdx       SPDX busl 1 1
cc0            spdx       SPDX cc0 1 0
denied         licensed,licenced  (?:not|never|no longer) licen[sc]ed UNDER(?:mit|apache|bsd|gnu|[al]?gpl|cc|creative commons)
denied         domain     (?:not|no longer) in the public domain
"""

# Excerpts from licence texts.
_LICENSE_TEXT_RULES = """
mit            hereby     permission is hereby granted free of charge to any person obtaining a copy of this software
mit            portions   this permission notice shall be included in all copies or substantial portions of the software
isc            hereby     permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
hpnd           hereby     distribute this software and its documentation for any purpose and without fee is hereby granted
bsd            redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd            redistributions  redistributions of source code must retain the above copyright notice
bsd-3          endorse    nor the names of (?:its|their) contributors may be used to endorse or promote products
bsd-4          advertising  all advertising materials mentioning features or use of this software must display
apache-2       compliance  you may not use this file except in compliance with the LICENSE you may obtain a copy
apache-2       asf        licensed to the apache software foundation asf under one or more contributor LICENSE agreements
apache-2       apache     apache LICENSE version 2 0 january 2004
apache-1.1     apache     this product includes software developed by the apache software foundation
gpl-2          gnu        gnu general public LICENSE as published by the free software foundation (?:either )?version 2
gpl-3          gnu        gnu general public LICENSE as published by the free software foundation (?:either )?version 3
gpl-3          copyleft   the gnu general public LICENSE is a free copyleft LICENSE for software
lgpl-2         gnu        gnu library general public LICENSE as published by the free software foundation (?:either )?version 2
lgpl-2.1       lesser     gnu lesser general public LICENSE as published by the free software foundation (?:either )?version 2 1
lgpl-3         lesser     gnu lesser general public LICENSE as published by the free software foundation (?:either )?version 3
agpl-3         affero     gnu affero general public LICENSE as published by the free software foundation
gfdl           invariant  with no invariant sections no front cover texts and no back cover texts
classpath      independent  give you permission to link this library with independent modules to produce an executable
fsf-ap         royalty    copying and distribution of this file with or without modification are permitted in any medium without royalty
mpl-2          mozilla    this source code form is subject to the terms of the mozilla public LICENSE
mpl-2          mpl        if a copy of the mpl was not distributed with this file
mpl-1.1        mozilla    the contents of this file are subject to the mozilla public LICENSE version 1 1
zlib           misrepresented  the origin of this software must not be misrepresented
zlib           plainly    altered source versions must be plainly marked as such
boost-1        hereby     permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense      unencumbered  this is free and unencumbered software released into the public domain
cc0            waived     has waived all copyright and related or neighbou?ring rights
ofl-1.1        font       this font software is licensed under the sil open font LICENSE
json           evil       the software shall be used for good not evil
beerware       beer       you think this stuff is worth it you can buy me a beer in return
postgresql     hereby     for any purpose without fee and without a written agreement is hereby granted
artistic       perl       under the same terms as perl itself
ncsa           redistributions  redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
commons-clause  sell      the LICENSE does not grant to you the right to sell the software
elastic-2      hosted     you may not provide the software to third parties as a hosted or managed service
public-domain  blessing   the author disclaims copyright to this source code in place of a legal notice here is a blessing
ogl-uk         sector     contains public sector information licensed under the open government LICENSE
proprietary    reproduced  no part of this WORD may be reproduced
proprietary    rewritten  may not be published broadcast rewritten or redistributed
proprietary    prohibited  unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: WORD){0,8} is (?:strictly )?prohibited
"""

_URL_RULES = """
mit            opensource  opensource org licenses? mit
bsd-2          opensource  opensource org licenses? bsd 2 clause
bsd-3          opensource  opensource org licenses? bsd 3 clause
isc            opensource  opensource org licenses? isc
apache-2       apache     apache org licenses license 2 0
gpl            gnu        gnu org (?:licenses|copyleft) gpl
gpl-2          gnu        gnu org licenses (?:old licenses )?gpl 2 0
gpl-3          gnu        gnu org licenses gpl 3 0
lgpl           gnu        gnu org (?:licenses lgpl|copyleft lesser)
agpl-3         gnu        gnu org licenses agpl
gfdl           gnu        gnu org (?:licenses|copyleft) fdl
mpl-2          mozilla    mozilla org (?:en us )?mpl 2 0
epl-1          eclipse    eclipse org legal epl v10
epl-2          eclipse    eclipse org legal epl (?:2 0|v20)
boost-1        boost      boost org license 1 0
unlicense      unlicense  unlicense org
wtfpl          wtfpl      wtfpl net
ofl-1.1        sil        scripts sil org ofl
cc-by          creativecommons  creativecommons org licenses by
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
odbl-1         opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ogl-uk         nationalarchives  nationalarchives gov uk doc open government licence
"""

# Licence names that identify a specific version or variant, and explicit licence grants.
_EXACT_NAME_RULES = """
mit            mit        under the mit license
apache-2       apache     apache license version 2
cc-by-nc       cc         cc by nc
mit            mit        LICENSED UNDERmit(?: LICENSE)?
mit            lizenz     unter der mit lizenz
mit            sous       sous (?:la )?licence mit
mit            licencia   bajo (?:la )?licencia mit
mit-0          attribution  mit no attribution
apache-2       apache     apache (?:software )?(?:LICENSE )?VER2 0
apache-2       apache     apache VER2 LICENSE
apache-1.1     apache     apache (?:software )?LICENSE VER1 1
bsd-0          0bsd,bsd   0bsd|zero clause bsd|bsd zero clause
bsd-2          bsd        bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2          bsd,freebsd  (?:simplified bsd|freebsd) LICENSE
bsd-3          bsd        bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3          bsd        (?:new|modified|revised) bsd LICENSE
bsd-4          bsd        bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
gpl-1          gnu        gnu general public LICENSE VER1
gpl-2          gnu        gnu general public LICENSE VER2
gpl-3          gnu        gnu general public LICENSE VER3
gpl-2          gpl,gpl2,gplv2  gpl VER2|gplv?2
gpl-3          gpl,gpl3,gplv3  gpl VER3|gplv?3
lgpl-2         library    library general public LICENSE VER2
lgpl-2.1       lesser     lesser general public LICENSE VER2 1
lgpl-3         lesser     lesser general public LICENSE VER3
lgpl-2.1       lgpl,lgpl2,lgplv2  (?:lgpl VER2|lgplv?2) 1
lgpl-3         lgpl,lgpl3,lgplv3  lgpl VER3|lgplv?3
agpl-3         affero     affero (?:general public LICENSE|gpl) VER3
agpl-3         agpl,agpl3,agplv3  agpl VER3|agplv?3
gfdl-1.2       gnu        gnu free documentation LICENSE VER1 2
gfdl-1.3       gnu        gnu free documentation LICENSE VER1 3
mpl-1.1        mozilla,mpl  (?:mozilla public LICENSE|mpl) VER1 1
mpl-2          mozilla,mpl  (?:mozilla public LICENSE|mpl) VER2
epl-1          eclipse,epl  (?:eclipse public LICENSE|epl) VER1 0
epl-2          eclipse,epl  (?:eclipse public LICENSE|epl) VER2 0
eupl-1.1       eupl       eupl VER1 1
eupl-1.2       eupl       eupl VER1 2
cddl-1         cddl       cddl VER1 [01]
artistic-2     artistic   artistic (?:LICENSE )?VER2 0
afl-3          academic   academic free LICENSE (?:afl )?VER3
osl-3          osl        osl VER3 0
ecl-2          educational  educational community LICENSE VER2
boost-1        boost      boost software LICENSE
busl-1.1       business   business source LICENSE
sspl-1         server     server side public LICENSE
elastic-2      elastic    elastic LICENSE VER2
lppl           latex      latex project public LICENSE
php-3          php        php LICENSE VER3|version 3 01? of the php LICENSE
psf-2          python     python software foundation LICENSE
zpl-2          zope       zope public LICENSE
ms-pl          microsoft  microsoft public LICENSE
ms-rl          microsoft  microsoft reciprocal LICENSE
apsl-2         apple      apple public source LICENSE
upl-1          permissive  universal permissive LICENSE
mulan-2        mulan      mulan (?:psl|permissive software LICENSE) VER2
blueoak-1      oak        blue oak model LICENSE
cecill-2       cecill     cecill (?:LICENSE )?VER2
cecill-b       cecill     cecill b
cecill-c       cecill     cecill c
ofl-1.1        font       open font LICENSE
ncsa           ncsa       ncsa open source LICENSE
polyform-nc    polyform   polyform NONCOMMERCIAL
openrail       openrail,rail  (?:creativeml|bigscience|bigcode) open ?rail
cc0            cc0,cc     cc0|cc zero
cc0            commons    creative commons (?:zero|public domain dedication)
cc-by          cc         cc by [1-4] [05]
cc-by-sa       cc         cc by sa
cc-by-nd       cc         cc by nd
cc-by-nc-sa    cc         cc by nc sa
cc-by-nc-nd    cc         cc by nc nd
cc-by          commons    creative commons attribution
cc-by-sa       attribution  (?:creative commons )?attribution SHAREALIKE
cc-by-nd       attribution  (?:creative commons )?attribution NODERIVS
cc-by-nc       attribution  (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nc-sa    attribution  (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-nd    attribution  (?:creative commons )?attribution NONCOMMERCIAL NODERIVS
cc-by          namensnennung  creative commons namensnennung
cc-by-sa       namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc       commerciale  (?:creative commons )?attribution pas (?:d |d’)utilisation commerciale
cc-by-sa       partage    (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc       atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-sa       atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
odbl-1         database   open database LICENSE
odc-by         commons    open data commons attribution LICENSE
pddl           dedication  public domain dedication (?:and )?LICENSE
cdla           community  community data LICENSE agreement
public-domain  domain     (?:released|placed|dedicated) (?:in|into|to) the public domain
proprietary    reserved   all rights reserved
proprietary    vorbehalten  alle rechte vorbehalten
proprietary    réservés   tous droits réservés
proprietary    reservados  todos (?:los derechos|os direitos) reservados
proprietary    riservati  tutti i diritti (?:sono )?riservati
proprietary    voorbehouden  alle rechten voorbehouden
proprietary    confidential  proprietary and confidential|confidential and proprietary
"""

# Licence family names and plain-language usage restrictions.
_MENTION_RULES = """
mit            mit        mit (?:style )?(?:LICENSEd?|lizenz)|(?:LICENSE|licencia) mit
mit            expat,x11  (?:expat|x11) LICENSE
apache         apache     apache (?:software )?(?:LICENSEd?|lizenz)|(?:LICENSE|licencia) apache
bsd            bsd        bsd (?:style |like )?LICENSEd?|LICENSE bsd
isc            isc        isc LICENSEd?|LICENSE isc
zlib           zlib       zlib (?:libpng )?LICENSE
gpl            gnu        gnu (?:general )?public LICENSE
gpl            gpl        gnu gpl|gpl LICENSEd?|UNDERgpl
gpl            gnu        licence publique générale gnu|licencia pública general (?:de )?gnu
lgpl           lesser,lgpl  lesser general public LICENSE|lgpl
agpl           affero,agpl  affero general public LICENSE|agpl
gfdl           gnu,gfdl   gnu free documentation LICENSE|gfdl
mpl            mozilla    mozilla public LICENSE
epl            eclipse    eclipse public LICENSE
eupl           european,eupl  european union public LICENSE|eupl
cddl           distribution,cddl  common development and distribution LICENSE|cddl
artistic       artistic   UNDERartistic LICENSE|perl artistic LICENSE
openssl        openssl    openssl LICENSE
unlicense      unlicense  the unlicense
wtfpl          wtfpl      wtfpl
odbl-1         odbl       odbl
ogl            government  open government LICENSE
cc-by          cc         UNDERcc by|cc by LICENSE
cc             commons    creative commons (?:LICENSE|lizenz)|(?:licence|licencia) creative commons
cc             reserved   some rights reserved
non-commercial  commercial,noncommercial  for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
non-commercial  commercial  not for commercial use|commercial use is (?:prohibited|not permitted)
research-only  research   for (?:academic )?research (?:use|purposes) only
no-training    train      may not be used to train (?:ai|artificial intelligence|machine learning|language models)
no-training    mining     text and data mining (?:is prohibited|rights (?:are )?reserved)
proprietary    agreement  end user LICENSE agreement
proprietary    permission  (?:reprinted|reproduced) (?:with|by) (?:kind )?permission
"""


def _parse_rules(table: str, priority: int, confidence: float) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(label, tuple(keywords.split(",")), pattern, priority, confidence)
        for label, keywords, pattern in lines
    ]


RULES = (
    *_parse_rules(_DECLARATION_RULES, priority=5, confidence=1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, priority=4, confidence=0.95),
    *_parse_rules(_URL_RULES, priority=3, confidence=0.9),
    *_parse_rules(_EXACT_NAME_RULES, priority=2, confidence=0.8),
    *_parse_rules(_MENTION_RULES, priority=1, confidence=0.5),
)
