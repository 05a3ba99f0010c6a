"""Signatures of licenses, over the words of a text in lower case with single spaces between.

A word is a run of letters and digits, so "GPL-3.0-or-later" reads "gpl 3 0 or later".
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: How sure a detection is, by its rank.  Rank 0 are plain mentions, which nothing suppresses.
CERTAINTY = (0.5, 1.0, 0.9, 0.7, 0.3)
MENTION, TEXT, VERSION, NAME, HINT = range(5)

#: Phrases that count wherever they stand.
MENTIONS = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Under each keyword, which a text must hold before the rules are tried: rank, label, pattern.
#: Of rules with the same rank the upper one wins.  A label takes the versions that its
#: pattern captures.
SIGNATURES = """
permission is hereby granted
  1 mit-0       permission is hereby granted free of charge to any person obtaining a copy of this software .{0,400}?sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
  1 mit         permission is hereby granted free of charge to any person obtaining a copy of this software
  1 bsl-1.0     permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
  1 ofl-1.1     permission is hereby granted free of charge to any person obtaining a copy of the font software
  1 ncsa        permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
to use copy modify
  1 isc         permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
  1 0bsd        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
  1 postgresql  permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
  1 hpnd        permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
redistribution and use
  1 bsd-4-clause redistribution and use in source and binary forms .{0,700}? all advertising materials mentioning features or use of this software
  1 bsd-3-clause redistribution and use in source and binary forms .{0,900}? neither the names? of .{1,120}? may be used to endorse or promote
  1 bsd-2-clause redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
  4 bsd         redistribution and use (?:of|in) (?:this )?(?:source|binary|software)
unencumbered
  1 unlicense   this is free and unencumbered software released into the public domain
freely subject to
  1 zlib        permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to
do what the
  1 wtfpl       you just do what the f\\w+ you want to
beerware
  2 beerware    beerware license(?: revision 42)?
buy me a beer
  1 beerware    as long as you retain this notice you can do whatever you want with this stuff
apache
  2 apache-{}   apache (?:software |public )?licen[cs]e (?:v ?|version |ver )?([12])(?: ([01]))?
  2 apache-{}   apache org licenses license ([12]) ([01])
  2 apache-{}   apache ([12]) ([01])(?: licen[cs]e)?
  3 apache      apache (?:software |public )?licen[cs]e
  4 apache      apache software foundation
not use this file except
  1 apache-2.0  you may not use this file except in compliance with the license you may obtain a copy of the license at http\\w* www apache org
gnu
  2 agpl-{}     gnu affero general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v ?|version )([123])(?: ([01]))?
  2 lgpl-{}     gnu (?:lesser|library) (?:general )?public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v ?|version )([23])(?: ([01]))?
  2 gpl-{}      gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v ?|version )([123])(?: ([01]))?
  2 gfdl-{}     gnu free documentation licen[cs]e (?:v ?|version )(1) ([123])
  2 gpl-{}      gnu org licenses (?:old licenses )?gpl ([123]) ([01])
  2 lgpl-{}     gnu org licenses (?:old licenses )?lgpl ([23]) ([01])
  2 agpl-{}     gnu org licenses agpl ([3]) (0)
  2 gfdl-{}     gnu org licenses fdl (1) ([123])
  2 gpl-{}      gnu gpl (?:v ?|version )?([123])(?: ([01]))?
  3 agpl        gnu affero general public licen[cs]e
  3 lgpl        gnu (?:lesser|library) (?:general )?public licen[cs]e
  3 gfdl        gnu free documentation licen[cs]e
  3 gpl         gnu general public licen[cs]e
  3 gpl         gnu (?:gpl|public licen[cs]e)
  3 lgpl        gnu lgpl
  3 agpl        gnu agpl
  4 gpl         gnu org (?:licenses|copyleft)
gpl
  2 agpl-{}     a ?gpl ?v?(3)(?: (0))?
  2 lgpl-{}     l ?gpl ?v?([23])(?: ([01]))?
  2 gpl-{}      gpl ?v?([123])(?: ([01]))?
  2 gpl-{}      gpl version ([123])(?: ([01]))?
  3 gpl         (?:under|licensed|released|terms of) (?:the )?gpl
  3 lgpl        (?:under|licensed|released|terms of) (?:the )?lgpl
  3 agpl        (?:under|licensed|released|terms of) (?:the )?agpl
  4 gpl         gpl (?:compatible|licensed|licen[cs]e|or later)
free software you can redistribute
  1 agpl        free software you can redistribute it and or modify it under the terms of the gnu affero general public license
  1 lgpl        free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) (?:general )?public license
  1 gpl         free software you can redistribute it and or modify it under the terms of the gnu general public license
mozilla
  2 mpl-{}      mozilla public licen[cs]e (?:v ?|version |ver )?([12]) ([01])
  2 mpl-{}      mozilla org (?:en us )?mpl ([12]) ([01])
  3 mpl         mozilla public licen[cs]e
  3 mpl         mozilla org (?:en us )?mpl
mpl
  2 mpl-{}      mpl ?v?([12])(?: ([01]))?
  3 mpl         (?:under|licensed under) (?:the )?mpl
eclipse
  2 epl-{}      eclipse public licen[cs]e (?:v ?|version )?([12]) (0)
  2 epl-{}      eclipse org legal epl v?([12])(?:0| (0))
  2 edl-1.0     eclipse distribution licen[cs]e
  3 epl         eclipse public licen[cs]e
common public
  2 cpl-1.0     common public licen[cs]e (?:v ?|version )1 0
  3 cpl         common public licen[cs]e
common development
  2 cddl-{}     common development and distribution licen[cs]e (?:cddl )?(?:v ?|version )(1) ([01])
  3 cddl        common development and distribution licen[cs]e
cddl
  2 cddl-{}     cddl ?v?(1) ([01])
  3 cddl        (?:under|licensed under) (?:the )?cddl
european union
  2 eupl-{}     european union public licen[cs]e (?:eupl )?(?:v ?|version )(1) ([012])
  3 eupl        european union public licen[cs]e
eupl
  2 eupl-{}     eupl ?v?(1) ([012])
mit license
  2 mit         (?:released|licensed|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?mit licen[cs]e
  3 mit         (?:the )?mit licen[cs]e
opensource org
  2 mit         opensource org licenses? mit
  2 isc         opensource org licenses? isc
  2 zlib        opensource org licenses? zlib
  2 bsd-{}-clause opensource org licenses? bsd ([234]) clause
  2 apache-2.0  opensource org licenses? apache 2 0
  2 gpl-{}      opensource org licenses? gpl ([23]) (0)
  2 lgpl-{}     opensource org licenses? lgpl ([23]) ([01])
  2 mpl-2.0     opensource org licenses? mpl 2 0
  2 artistic-{} opensource org licenses? artistic (?:licen[cs]e )?([12]) (0)
  4 open-source opensource org licenses?
x11
  3 x11         x11 licen[cs]e
bsd
  2 bsd-{}-clause (?:new |modified |simplified |revised )?bsd ([0234]) clause(?: licen[cs]e)?
  2 bsd-{}-clause ([234]) clause bsd(?: licen[cs]e)?
  2 bsd-3-clause (?:new|modified|revised) bsd licen[cs]e
  2 bsd-2-clause (?:simplified|freebsd) bsd licen[cs]e
  2 bsd-4-clause (?:original|old) bsd licen[cs]e
  3 bsd         bsd (?:style )?licen[cs]e
  4 bsd         bsd style
isc license
  3 isc         isc licen[cs]e
zlib
  3 zlib        zlib (?:libpng )?licen[cs]e
boost
  2 bsl-1.0     boost software licen[cs]e (?:v ?|version )?1 0
  2 bsl-1.0     boost org license 1 0
  3 bsl         boost software licen[cs]e
artistic
  2 artistic-{} artistic licen[cs]e (?:v ?|version )?([12]) (0)
  3 artistic    (?:perl )?artistic licen[cs]e
perl
  3 perl        under the same terms as perl(?: itself)?
python
  2 psf-2.0     python software foundation licen[cs]e (?:v ?|version )2
  3 psf         python software foundation licen[cs]e
  3 psf         python licen[cs]e
php
  2 php-{}      php licen[cs]e (?:v ?|version )([23]) ([01])
  3 php         php licen[cs]e
ruby
  3 ruby        (?:under|licensed) (?:the )?(?:same terms as )?ruby(?: licen[cs]e)
openssl
  3 openssl     openssl licen[cs]e
open font
  2 ofl-1.1     (?:sil )?open font licen[cs]e (?:v ?|version )?1 1
  3 ofl         (?:sil )?open font licen[cs]e
scripts sil
  2 ofl         scripts sil org ofl
creative commons
  2 cc-by-nc-sa-{} creative commons attribution non ?commercial share ?alike ([1234])(?: ([05]))?
  2 cc-by-nc-nd-{} creative commons attribution non ?commercial no ?deriv\\w* ([1234])(?: ([05]))?
  2 cc-by-nc-{} creative commons attribution non ?commercial ([1234])(?: ([05]))?
  2 cc-by-sa-{} creative commons attribution share ?alike ([1234])(?: ([05]))?
  2 cc-by-nd-{} creative commons attribution no ?deriv\\w* ([1234])(?: ([05]))?
  2 cc-by-{}    creative commons attribution ([1234])(?: ([05]))?
  2 cc0-1.0     creative commons (?:cc0|zero|public domain dedication)(?: 1 0)?
  3 cc-by-nc-sa creative commons attribution non ?commercial share ?alike
  3 cc-by-nc-nd creative commons attribution non ?commercial no ?deriv\\w*
  3 cc-by-nc    creative commons attribution non ?commercial
  3 cc-by-sa    creative commons attribution share ?alike
  3 cc-by-nd    creative commons attribution no ?deriv\\w*
  3 cc-by       creative commons attribution
  4 cc          creative commons(?: licen[cs]e)?
creativecommons org
  2 cc-by-nc-sa-{} creativecommons org licenses by nc sa ([1234]) ([05])
  2 cc-by-nc-nd-{} creativecommons org licenses by nc nd ([1234]) ([05])
  2 cc-by-nc-{} creativecommons org licenses by nc ([1234]) ([05])
  2 cc-by-sa-{} creativecommons org licenses by sa ([1234]) ([05])
  2 cc-by-nd-{} creativecommons org licenses by nd ([1234]) ([05])
  2 cc-by-{}    creativecommons org licenses by ([1234]) ([05])
  2 cc0-1.0     creativecommons org publicdomain zero 1 0
  4 cc          creativecommons org
cc by
  2 cc-by-nc-sa-{} cc by nc sa ([1234])(?: ([05]))?
  2 cc-by-nc-nd-{} cc by nc nd ([1234])(?: ([05]))?
  2 cc-by-nc-{} cc by nc ([1234])(?: ([05]))?
  2 cc-by-sa-{} cc by sa ([1234])(?: ([05]))?
  2 cc-by-nd-{} cc by nd ([1234])(?: ([05]))?
  2 cc-by-{}    cc by ([1234])(?: ([05]))?
  3 cc-by-nc-sa cc by nc sa
  3 cc-by-nc-nd cc by nc nd
  3 cc-by-nc    cc by nc
  3 cc-by-sa    cc by sa
  3 cc-by-nd    cc by nd
cc0
  2 cc0-1.0     cc0(?: 1 0)?(?: universal)?
public domain
  3 public-domain (?:is|are|placed|released|dedicated|put) (?:in|into|to) the public domain
  3 public-domain public domain dedication
  4 public-domain public domain
open database
  2 odbl-1.0    open database licen[cs]e (?:odbl )?(?:v ?|version )?1 0
  3 odbl        open database licen[cs]e
open data commons
  2 odc-by      open data commons attribution licen[cs]e
  2 pddl        open data commons public domain dedication
open government
  2 ogl-{}      open government licen[cs]e (?:v ?|version )?([123])(?: (0))?
  3 ogl         open government licen[cs]e
etalab
  2 etalab-{}   etalab (?:open licen[cs]e |licence ouverte )?(?:v ?|version )?([12])(?: (0))?
business source
  2 busl-1.1    business source licen[cs]e (?:v ?|version )?1 1
  3 busl        business source licen[cs]e
server side public
  2 sspl-1.0    server side public licen[cs]e (?:v ?|version )?1
  3 sspl        server side public licen[cs]e
elastic license
  2 elastic-2.0 elastic licen[cs]e (?:v ?|version )?2(?: 0)?
  3 elastic     elastic licen[cs]e
microsoft
  3 ms-pl       microsoft public licen[cs]e
  3 ms-rl       microsoft reciprocal licen[cs]e
academic free
  2 afl-{}      academic free licen[cs]e (?:v ?|version )?([123]) ([012])
  3 afl         academic free licen[cs]e
open software license
  2 osl-{}      open software license (?:v ?|version )?([123]) ([01])
  3 osl         open software license
all rights reserved
  4 proprietary all rights reserved
proprietary
  3 proprietary proprietary and confidential
  3 proprietary (?:unauthori[sz]ed copying|unauthori[sz]ed use) .{0,80}? strictly prohibited
end user license
  3 proprietary end user licen[cs]e agreement
"""

#: Identifiers that a file can carry in an SPDX tag; each gives one signature.
TAGS = """
0bsd afl-3.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0
blueoak-1.0.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0 busl-1.1
cc-by-1.0 cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-3.0 cc-by-nc-sa-4.0
cc-by-nd-4.0 cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cecill-b cecill-c cpl-1.0 ecl-2.0 epl-1.0 epl-2.0
eupl-1.1 eupl-1.2 gfdl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later hpnd
isc lgpl-2.0 lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later lppl-1.3c mit mit-0 mpl-1.1
mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 osl-3.0 php-3.01 postgresql psf-2.0 python-2.0 ruby unicode-dfs-2016
unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
""".split()


class Rule(NamedTuple):
    keyword: bytes
    rank: int
    label: str
    pattern: re.Pattern


def _rule(keyword: str, rank: int, label: str, pattern: str) -> Rule:
    """Patterns match whole words in a text that starts and ends with a space."""
    return Rule(keyword.encode(), rank, label, re.compile(b" (?:%s)(?= )" % pattern.encode()))


def rules() -> list[Rule]:
    """All rules, the stronger ones of a rank first."""
    found = [_rule(phrase, MENTION, label, phrase) for label, phrase in MENTIONS.items()]
    for tag in sorted(TAGS, key=len, reverse=True):
        found.append(_rule("spdx license identifier", TEXT, tag, "spdx license identifier " + re.sub("[^a-z0-9]", " ", tag)))
    for line in SIGNATURES.strip().splitlines():
        if line.startswith("  "):
            rank, label, pattern = line.split(maxsplit=2)
            found.append(_rule(keyword, int(rank), label, pattern))
        else:
            keyword = line
    return found
