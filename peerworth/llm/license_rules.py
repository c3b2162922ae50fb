"""Licence notice signatures, written as regular expressions over lowercase words joined by single spaces.

Punctuation is stripped before matching, so "CC BY-NC 4.0" becomes ``cc by nc 4 0``. In each signature, ``@``
marks the prefilter keyword: a whole word that every match contains. The rule is skipped for texts without it.
"""

import re
from typing import NamedTuple

# Rule priorities by evidence type, from weakest to strongest.
MENTION, NAME, VERSION, WORDING = 1, 2, 3, 4
CONFIDENCE = {MENTION: 0.4, NAME: 0.7, VERSION: 0.9, WORDING: 1.0}


class Rule(NamedTuple):
    """A licence detection rule. Matches of a base rule are reported even when another rule suppresses them."""

    label: str
    priority: int
    keyword: str
    pattern: str
    is_base: bool = False


def parse_rules(priority: int, table: str, is_base: bool = False) -> tuple[Rule, ...]:
    """Parse rules from a text table with one label and signature per line."""
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return tuple(
        Rule(
            label,
            priority,
            re.search(r"@(\w+)", signature)[1],
            signature.replace("@", ""),
            is_base,
        )
        for label, signature in rows
    )


_BASE_SIGNATURES = """
mit     mit @license
apache  @apache license
gpl     @general public license
"""

# Excerpts from licence texts, and machine-readable SPDX tags.
_WORDING_SIGNATURES = r"""
mit              permission is @hereby granted free of charge to any person obtaining a copy
mit              the above copyright notice and this permission notice shall be included in all copies or @substantial
apache-2.0       you may not use this file except in @compliance with the licen[cs]e
apache-2.0       licensed to the @apache software foundation (asf )?under one or more contributor licen[cs]e agreements
bsd              @redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause     neither the names? of (\S+ ){1,16}may be used to @endorse or promote products
bsd-4-clause     all @advertising materials mentioning features or use of this software must display
isc              permission to use copy modify and (or )?@distribute this software for any purpose with or without fee
hpnd             permission to use copy modify (and )?@distribute (and sell )?this software and its documentation
zlib             the origin of this software must not be @misrepresented
zlib             altered source versions must be @plainly marked as such
bsl-1.0          permission is @hereby granted free of charge to any person or organization obtaining a copy
unlicense        this is free and @unencumbered software released into the public domain
beerware         you can buy me a @beer in return
json             the software shall be used for good not @evil
gpl              you can @redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl             @redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e
agpl             @redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gfdl             with no @invariant sections (with )?no front cover texts
fsfap            copying and distribution of this file with or without modification are permitted in any @medium
fsful            gives @unlimited permission to copy (and or )?distribute (and modify )?it
mpl-2.0          if a copy of the @mpl was not distributed with this file
mpl-2.0          this source code form is @incompatible with secondary licen[cs]es
epl              the @accompanying program is provided under the terms of this eclipse public licen[cs]e
cddl             when distributing covered code include this @cddl header in each file
ofl              with reserved @font names?
artistic         under the same terms as (the )?@perl (5 )?(programming language system )?itself
cc0-1.0          has @waived all copyright and related or neighbou?ring rights
cc0-1.0          to the extent possible under law (\S+ ){1,12}@dedicated all copyright
blessing         the author @disclaims copyright to this source code
public-domain    this work has been identified as being free of known @restrictions under copyright law
us-government    (a )?work of the (united states|u s|us) (federal )?@government
proprietary      unauthori[sz]ed @copying of this file via any medium is strictly prohibited
proprietary      no part of this (\S+ ){1,3}may be @reproduced
proprietary      may not be (\S+ ){1,12}without (the )?(prior |express ){1,2}@written (permission|consent)
mit              @spdx license identifier mit(?! 0)
apache-2.0       @spdx license identifier apache 2 0
isc              @spdx license identifier isc
zlib             @spdx license identifier zlib
unlicense        @spdx license identifier unlicense
proprietary      @spdx license identifier (unlicensed|licenseref proprietary)
"""

# Licence names with a version or variant, short identifiers and URLs.
_VERSION_SIGNATURES = r"""
apache-2.0       @apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0       @apache (v ?)?2 0
apache-2.0       @apache org licenses license 2 0
apache-1.1       @apache ((software )?licen[cs]e )?(version |v ?)?1 1
apache-1.0       @apache ((software )?licen[cs]e )?(version |v ?)?1 0
mit              @opensource org licenses? mit
mit-0            mit no @attribution
mit-0            @license (identifier )?mit 0
gpl-3.0          (gnu )?@general public licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-2.0          (gnu )?@general public licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-1.0          (gnu )?@general public licen[cs]e (gpl )?(version |v ?)1( 0)?
gpl-3.0          (gnu )?@gpl (version |v ?)?3( 0)?
gpl-2.0          (gnu )?@gpl (version |v ?)?2( 0)?
gpl-3.0          @gplv3
gpl-2.0          @gplv2
lgpl-3.0         (gnu )?@lesser general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?
lgpl-2.1         (gnu )?@lesser general public licen[cs]e (lgpl )?(version |v ?)?2 1
lgpl-2.0         (gnu )?@library general public licen[cs]e (lgpl )?(version |v ?)?2( 0)?
lgpl-3.0         (gnu )?@lgpl (version |v ?)?3( 0)?
lgpl-2.1         (gnu )?@lgpl (version |v ?)?2 1
lgpl-3.0         @lgplv3
lgpl-2.1         @lgplv2 1
agpl-3.0         (gnu )?@affero general public licen[cs]e (agpl )?(version |v ?)?3( 0)?
agpl-3.0         (gnu )?@agpl (version |v ?)?3( 0)?
agpl-3.0         @agplv3
gfdl-1.3         (gnu )?free @documentation licen[cs]e (version |v ?)?1 3
gfdl-1.2         (gnu )?free @documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3         @gfdl (version |v ?)?1 3
bsd-2-clause     @bsd (2|two) clause( simplified)?( licen[cs]e)?
bsd-2-clause     ((2|two) clause|simplified) @bsd( licen[cs]e)?
bsd-2-clause     @freebsd licen[cs]e
bsd-3-clause     @bsd (3|three) clause( new or revised)?( licen[cs]e)?
bsd-3-clause     ((3|three) clause|new|modified|revised) @bsd licen[cs]e
bsd-4-clause     @bsd (4|four) clause( licen[cs]e)?
bsd-4-clause     ((4|four) clause|original) @bsd licen[cs]e
0bsd             @0bsd
0bsd             @bsd zero clause( licen[cs]e)?
mpl-2.0          @mozilla public licen[cs]e (version |v ?)?2( 0)?
mpl-1.1          @mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0          @mpl (version |v ?)?2 0
mpl-1.1          @mpl (version |v ?)?1 1
epl-2.0          @eclipse public licen[cs]e (version |v ?)?2( 0)?
epl-1.0          @eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-2.0          @epl (version |v ?)?2 0
epl-1.0          @epl (version |v ?)?1 0
cddl-1.0         common development and @distribution licen[cs]e (cddl )?(version |v ?)?1 0
cddl-1.0         @cddl (version |v ?)?1 0
cddl-1.1         @cddl (version |v ?)?1 1
eupl-1.2         european @union public licen[cs]e (eupl )?(version |v ?)?1 2
eupl-1.2         @eupl (version |v ?)?1 2
eupl-1.1         @eupl (version |v ?)?1 1
artistic-2.0     @artistic (licen[cs]e )?(version |v ?)?2 0
artistic-1.0     @artistic (licen[cs]e )?(version |v ?)?1 0
bsl-1.0          @boost software licen[cs]e( (version |v ?)?1 0)?
bsl-1.0          @boost org license 1 0 txt
bsl-1.0          @bsl 1 0
busl-1.1         @business source licen[cs]e( (version |v ?)?1 1)?
busl-1.1         @busl 1 1
afl-3.0          @academic free licen[cs]e (afl )?(version |v ?)?3 0
osl-3.0          open software @license (osl )?(version |v ?)?3 0
ofl-1.1          (sil )?open @font licen[cs]e (version |v ?)?1 1
ofl-1.1          @ofl (version |v ?)?1 1
lppl-1.3         @lppl (version |v ?)?1 3[abc]?
cecill-2.1       @cecill (version |v ?)?2 1
cecill-b         @cecill b
cecill-c         @cecill c
elastic-2.0      @elastic licen[cs]e (version |v ?)?2( 0)?
ecl-2.0          @educational community licen[cs]e (version |v ?)?2 0
zpl-2.1          @zope public licen[cs]e (zpl )?(version |v ?)?2 1
mulanpsl-2.0     @mulan (psl|permissive software licen[cs]e) (version |v ?)?2
odbl-1.0         @odbl (version |v ?)?1 0
odbl-1.0         @opendatacommons org licenses odbl
cdla-permissive  @cdla permissive( [12] 0)?
cdla-sharing     @cdla sharing( 1 0)?
cc0-1.0          @cc0( 1 0)?( universal)?
cc0-1.0          creative @commons zero
cc0-1.0          @creativecommons org publicdomain zero
public-domain    @creativecommons org publicdomain mark
cc-by            @cc by [1-4] [05]
cc-by-sa         @cc by sa( [1-4] [05])?
cc-by-nd         @cc by nd( [1-4] [05])?
cc-by-nc         @cc by nc( [1-4] [05])?
cc-by-nc-sa      @cc by nc sa( [1-4] [05])?
cc-by-nc-nd      @cc by nc nd( [1-4] [05])?
cc-by            @creativecommons org licenses by
cc-by-sa         @creativecommons org licenses by sa
cc-by-nd         @creativecommons org licenses by nd
cc-by-nc         @creativecommons org licenses by nc
cc-by-nc-sa      @creativecommons org licenses by nc sa
cc-by-nc-nd      @creativecommons org licenses by nc nd
cc-by            creative commons @attribution
cc-by-sa         (creative commons )?@attribution share ?alike
cc-by-nd         (creative commons )?@attribution no ?deriv\S*
cc-by-nc         (creative commons )?@attribution non ?commercial
cc-by-nc-sa      (creative commons )?@attribution non ?commercial share ?alike
cc-by-nc-nd      (creative commons )?@attribution non ?commercial no ?deriv\S*
cc-by            creative commons @namensnennung
cc-by-sa         (creative commons )?@namensnennung weitergabe unter gleichen bedingungen
cc-by-nd         (creative commons )?@namensnennung keine bearbeitung(en)?
cc-by-nc         (creative commons )?@namensnennung nicht ?kommerziell
cc-by-sa         (creative commons )?@attribution partage dans les mêmes conditions
cc-by-nd         (creative commons )?@attribution pas de modification
cc-by-nc         (creative commons )?@attribution pas d[ ’]utilisation commerciale
cc-by            creative commons @atribución
cc-by-sa         (creative commons )?@atribución compartir ?igual
cc-by-nd         (creative commons )?@atribución sin ?derivadas
cc-by-nc         (creative commons )?@atribución no ?comercial
ogl-3.0          open @government licen[cs]e (version |v ?)?3( 0)?
etalab-2.0       licence @ouverte (open licence )?(version |v ?)?2 0
dl-de-by-2.0     @datenlizenz deutschland namensnennung
dl-de-zero-2.0   @datenlizenz deutschland zero
polyform-nc      @polyform non ?commercial
polyform-shield  @polyform shield
"""

# Licence names without a version.
_NAME_SIGNATURES = r"""
mit              mit @licence
mit              @licensed under (the )?mit
mit              @licence mit
mit              @licencia mit
mit              @expat licen[cs]e
x11              @x11 licen[cs]e
apache           @apache (software licen[cs]e|licence|lizenz)
gpl              (gnu )?@general public licence
gpl              gnu @gpl
gpl              licence publique @générale gnu
gpl              licencia @pública general (de )?gnu
lgpl             (gnu )?(lesser|library) @general public licen[cs]e
lgpl             (gnu )?@lgpl
agpl             (gnu )?@affero (general public licen[cs]e|gpl)
agpl             (gnu )?@agpl
gfdl             (gnu )?free @documentation licen[cs]e
gfdl             @gfdl
bsd              @bsd (style )?licen[cs]ed?
isc              @isc licen[cs]e
zlib             @zlib (libpng )?licen[cs]e
mpl              @mozilla public licen[cs]e
npl              @netscape public licen[cs]e
epl              @eclipse public licen[cs]e
edl              @eclipse distribution licen[cs]e
cpl              common public @license
cpal             common public @attribution licen[cs]e
cddl             common development and @distribution licen[cs]e
eupl             european @union public licen[cs]e
eupl             @eupl
artistic         @artistic license (as published|which comes|distributed with)
afl              @academic free licen[cs]e
osl              open software @license
ofl              (sil )?open @font licen[cs]e
lppl             @latex project public licen[cs]e
cecill           @cecill licen[cs]e
ms-pl            @microsoft public licen[cs]e
ms-rl            @microsoft reciprocal licen[cs]e
apsl             @apple public source licen[cs]e
ipl              @ibm public licen[cs]e
qpl              q public @license
rpl              @reciprocal public licen[cs]e
upl              universal @permissive licen[cs]e
sspl             @server side public licen[cs]e
ncsa             @ncsa open source licen[cs]e
nasa             @nasa open source agreement
psf              @python software foundation licen[cs]e
php              @php licen[cs]e
ruby             @ruby licen[cs]e
postgresql       @postgresql licen[cs]e
openssl          @openssl licen[cs]e
openldap         @openldap public licen[cs]e
sleepycat        @sleepycat licen[cs]e
vim              @vim licen[cs]e
w3c              @w3c (software |document |and |notice ){1,5}licen[cs]e
unicode          @unicode (inc )?licen[cs]e
blueoak          blue @oak model licen[cs]e
wtfpl            @wtfpl
unlicense        the @unlicense
unlicense        @unlicense org
hippocratic      @hippocratic licen[cs]e
commons-clause   @commons clause
cern-ohl         @cern (ohl|open hardware licen[cs]e)
odbl             open @database licen[cs]e
odc-by           open data @commons attribution licen[cs]e
pddl             public domain @dedication and licen[cs]e
cdla             community data licen[cs]e @agreement
ogl              open @government licen[cs]e
opl              open @publication licen[cs]e
free-art         free @art licen[cs]e
free-art         licence art @libre
openrail         @openrail( [mds])?
openrail         @responsible ai licen[cs]e
creative-commons creative @commons licen[cs]e
"""

# Rights statements that do not name a licence.
_MENTION_SIGNATURES = r"""
all-rights-reserved  all rights @reserved
all-rights-reserved  alle rechte @vorbehalten
all-rights-reserved  tous @droits r[ée]serv[ée]s
all-rights-reserved  todos los derechos @reservados
all-rights-reserved  todos os direitos @reservados
all-rights-reserved  tutti i diritti (sono )?@riservati
all-rights-reserved  alle rechten @voorbehouden
creative-commons     some rights @reserved
creative-commons     creative @commons
copyright            @copyright (c |© ?)?(19|20)\d\d
proprietary          @proprietary and confidential
proprietary          confidential and @proprietary
proprietary          end user licen[cs]e @agreement
public-domain        (released|placed|dedicated) (in|into|to) the public @domain
public-domain        (work|file|code|text|image) is in the public @domain
public-domain        @gemeinfrei
non-commercial       for (personal (and )?)?non @commercial (use|purposes) only
non-commercial       not for @commercial use
research-only        for (academic )?@research (use|purposes) only
no-redistribution    (do not|may not|must not) (copy or )?@redistribute
no-ai-training       not be used (for|to) (train|training) (of )?(any )?@ai
no-ai-training       text and data @mining (rights )?(is |are )?(expressly )?(reserved|prohibited)
gpl                  (under the )?@gpl licen[cs]ed?
"""

RULES = (
    *parse_rules(NAME, _BASE_SIGNATURES, is_base=True),
    *parse_rules(WORDING, _WORDING_SIGNATURES),
    *parse_rules(VERSION, _VERSION_SIGNATURES),
    *parse_rules(NAME, _NAME_SIGNATURES),
    *parse_rules(MENTION, _MENTION_SIGNATURES),
)
