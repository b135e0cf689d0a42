"""Licence signatures, most specific first.

Each line holds a label, a keyword that any matching text contains, and a regular expression
over lower-case words joined by single spaces (so "Version 2.0" reads "version 2 0"). The
order is the priority: where detections overlap, the earlier line wins.
"""

#: Short phrases that always count, whatever longer signature covers them.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Every keyword below contains one of these; texts without any are not searched further.
ROOTS = (
    "licen", "public domain", "creative commons", "cc by", "cc0", "copyright", "copyleft",
    "permission", "redistribution", "warranty", "all rights", "same terms as", "openrail",
    "open rail", "nasa open source", "non commercial use", "cecill", "no attribution", "w3c software",
    "datenlizenz",
)

SIGNATURES = r"""
agpl-3.0-or-later | affero general public license | gnu affero general public license (as published by the free software foundation )?(either )?(version |v )?3( 0)?( of the license)? or (at your option )?(any )?later( version)?
agpl-3.0-only | affero general public license | gnu affero general public license (version |v )?3( 0)? only
agpl-3.0 | affero general public license | (gnu )?affero general public license (version |v ?)?3( 0)?
agpl-1.0 | affero general public license | affero general public license (version |v ?)?1( 0)?
agpl | affero general public license | (gnu )?affero general public license
agpl-3.0 | license agpl | license agpl (v ?)?3( 0)?( only| or later)?
lgpl-3.0-or-later | lesser general public license | gnu lesser general public license (as published by the free software foundation )?(either )?(version |v )?3( 0)?( of the license)? or (at your option )?(any )?later( version)?
lgpl-2.1-or-later | lesser general public license | gnu lesser general public license (as published by the free software foundation )?(either )?(version |v )?2 1( of the license)? or (at your option )?(any )?later( version)?
lgpl-3.0 | lesser general public license | (gnu )?lesser general public license (version |v ?)?3( 0)?
lgpl-2.1 | lesser general public license | (gnu )?lesser general public license (version |v ?)?2 1
lgpl-2.0 | library general public license | (gnu )?library general public license (version |v ?)?2( 0)?
lgpl | lesser general public license | (gnu )?lesser general public license
lgpl | library general public license | (gnu )?library general public license
lgpl | license lgpl | license lgpl (v ?)?[23]( [01])?( only| or later)?
gpl-3.0-or-later | general public license | gnu general public license (as published by the free software foundation )?(either )?(version |v )?3( 0)?( of the license)? or (at your option )?(any )?later( version)?
gpl-2.0-or-later | general public license | gnu general public license (as published by the free software foundation )?(either )?(version |v )?2( 0)?( of the license)? or (at your option )?(any )?later( version)?
gpl-2.0-classpath | general public license | gnu general public license (version |v )?2( 0)? with (the )?classpath exception
gpl-3.0-gcc-exception | general public license | gnu general public license (version |v )?3( 0)? with (the )?gcc runtime library exception
gpl-3.0-only | general public license | gnu general public license (version |v )?3( 0)? only
gpl-2.0-only | general public license | gnu general public license (version |v )?2( 0)? only
gpl-3.0 | general public license | gnu general public license (version |v ?)?3( 0)?
gpl-2.0 | general public license | gnu general public license (version |v ?)?2( 0)?
gpl-1.0 | general public license | gnu general public license (version |v ?)?1( 0)?
gpl | general public license | gnu general public license
gpl-3.0 | license gpl | license gpl (v ?)?3( 0)?( only| or later)?
gpl-2.0 | license gpl | license gpl (v ?)?2( 0)?( only| or later)?
gpl | licensed under the gpl | licensed under the gpl(v[23])?
gpl | licensed under gpl | licensed under gpl ?v?[23]
gfdl-1.3 | free documentation license | gnu free documentation license (version |v )?1 3( or any later version)?
gfdl-1.2 | free documentation license | gnu free documentation license (version |v )?1 2( or any later version)?
gfdl-1.1 | free documentation license | gnu free documentation license (version |v )?1 1( or any later version)?
gfdl | free documentation license | (gnu )?free documentation license
apache-2.0 | apache license | licensed under the apache license version 2 0( the license)?
apache-2.0 | apache license | apache license (version |v ?)?2( 0)?
apache-1.1 | apache license | apache license (version |v ?)?1 1
apache-1.0 | apache license | apache license (version |v ?)?1 0
apache-1.1 | apache software license | apache software license (version |v ?)?1 1
apache-2.0 | apache software license | apache software license (version |v ?)?2( 0)?
apache | apache software license | apache software license
apache-2.0 | licenses license 2 0 | apache org licenses license 2 0
apache-2.0 | license apache | license apache 2 0
apache-2.0 | licensed under apache | licensed under apache 2( 0)?
apache | apache license | apache license
cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd 4 0( international)?
cc-by-nc-nd-3.0 | cc by nc nd | cc by nc nd 3 0( unported)?
cc-by-nc-nd-2.5 | cc by nc nd | cc by nc nd 2 5
cc-by-nc-nd-2.0 | cc by nc nd | cc by nc nd 2 0
cc-by-nc-nd | cc by nc nd | cc by nc nd
cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa 4 0( international)?
cc-by-nc-sa-3.0 | cc by nc sa | cc by nc sa 3 0( unported)?
cc-by-nc-sa-2.5 | cc by nc sa | cc by nc sa 2 5
cc-by-nc-sa-2.0 | cc by nc sa | cc by nc sa 2 0
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc-4.0 | cc by nc | cc by nc 4 0( international)?
cc-by-nc-3.0 | cc by nc | cc by nc 3 0( unported)?
cc-by-nc-2.5 | cc by nc | cc by nc 2 5
cc-by-nc-2.0 | cc by nc | cc by nc 2 0
cc-by-nc | cc by nc | cc by nc
cc-by-nd-4.0 | cc by nd | cc by nd 4 0( international)?
cc-by-nd-3.0 | cc by nd | cc by nd 3 0( unported)?
cc-by-nd-2.5 | cc by nd | cc by nd 2 5
cc-by-nd-2.0 | cc by nd | cc by nd 2 0
cc-by-nd | cc by nd | cc by nd
cc-by-sa-4.0 | cc by sa | cc by sa 4 0( international)?
cc-by-sa-3.0 | cc by sa | cc by sa 3 0( unported)?
cc-by-sa-2.5 | cc by sa | cc by sa 2 5
cc-by-sa-2.0 | cc by sa | cc by sa 2 0
cc-by-sa | cc by sa | cc by sa
cc-by-4.0 | cc by | cc by 4 0( international)?
cc-by-3.0 | cc by | cc by 3 0( unported)?
cc-by-2.5 | cc by | cc by 2 5
cc-by-2.0 | cc by | cc by 2 0
cc0-1.0 | cc0 | cc0 1 0( universal)?
cc0-1.0 | public domain dedication | (cc0|creative commons zero) public domain dedication
cc-by-nc-nd | creative commons attribution | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [234] [05])?( international| unported)?( public)?( license)?
cc-by-nc-sa | creative commons attribution | creative commons attribution non ?commercial share ?alike( [234] [05])?( international| unported)?( public)?( license)?
cc-by-nc | creative commons attribution | creative commons attribution non ?commercial( [234] [05])?( international| unported)?( public)?( license)?
cc-by-nd | creative commons attribution | creative commons attribution no ?deriv(ative)?s?( works)?( [234] [05])?( international| unported)?( public)?( license)?
cc-by-sa | creative commons attribution | creative commons attribution share ?alike( [234] [05])?( international| unported)?( public)?( license)?
cc-by-4.0 | creative commons attribution | creative commons attribution 4 0( international)?( public)?( license)?
cc-by-3.0 | creative commons attribution | creative commons attribution 3 0( unported)?( license)?
cc-by-2.0 | creative commons attribution | creative commons attribution 2 0( generic)?( license)?
cc-by | creative commons attribution | creative commons attribution( public)?( license)?
cc0-1.0 | creative commons zero | creative commons zero( v?1 0( universal)?)?
cc-by-nc-nd | creative commons | creative commons by nc nd
cc-by-nc-sa | creative commons | creative commons by nc sa
cc-by-nc | creative commons | creative commons by nc
cc-by-nd | creative commons | creative commons by nd
cc-by-sa | creative commons | creative commons by sa
cc-by | creative commons | creative commons by
cc-sampling | creative commons sampling | creative commons sampling( plus)?( 1 0)?( license)?
cc-pdm-1.0 | public domain mark | (creative commons )?public domain mark( 1 0)?
cc-by-nc-nd | licenses by nc nd | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa | licenses by nc sa | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc | licenses by nc | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd | licenses by nd | creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa | licenses by sa | creativecommons org licenses by sa( [1-4] [05])?
cc-by | licenses by | creativecommons org licenses by( [1-4] [05])?
cc | creative commons license | (under )?(a |the )?creative commons license
mit-0 | mit no attribution | mit no attribution( license)?|license mit no attribution
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files( the software)? to deal in the software without restriction
mit-modern-variant | permission is hereby granted without written agreement | permission is hereby granted without written agreement and without license or royalty fees to use copy modify and distribute this software
mit | mit license | (released|licensed|distributed|available) under (the )?(terms of the )?mit license
mit | mit license | (the )?mit license( mit)?
mit | license mit | license mit
mit | licensed under mit | licensed under mit
x11 | x11 license | (the )?(mit )?x11 license
expat | expat license | (the )?expat license
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met .{0,700}all advertising materials mentioning features
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met .{0,900}neither the name
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-4-clause | bsd 4 clause license | (the )?(original )?bsd 4 clause license
bsd-3-clause | bsd 3 clause license | (the )?bsd 3 clause license
bsd-2-clause | bsd 2 clause license | (the )?bsd 2 clause license
bsd-3-clause-clear | clear bsd license | (the )?clear bsd license
bsd-3-clause | new bsd license | (the )?new bsd license
bsd-3-clause | modified bsd license | (the )?modified bsd license
bsd-3-clause | revised bsd license | (the )?revised bsd license
bsd-2-clause | simplified bsd license | (the )?simplified bsd license
bsd-2-clause | freebsd license | (the )?freebsd license
bsd-0-clause | zero clause bsd license | (bsd )?zero clause bsd license
bsd-0-clause | license 0bsd | license 0bsd
bsd-3-clause | license bsd 3 | license bsd 3 clause
bsd-2-clause | license bsd 2 | license bsd 2 clause
bsd | bsd license | (the )?bsd license
bsd | bsd style license | (the )?bsd style license
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc license | (the )?isc license
hpnd | permission to use copy modify | permission to use copy modify (and )?distribute( and sell)? this software and its documentation for any purpose (and without fee )?is hereby granted
zlib | this software is provided as is without any express or implied warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | zlib license | (the )?zlib license
zlib | zlib libpng license | (the )?zlib libpng license
libpng | libpng license | (the )?libpng license
mpl-2.0 | mozilla public license | (subject to the terms of the )?mozilla public license (version |v )?2( 0)?
mpl-1.1 | mozilla public license | mozilla public license (version |v )?1 1
mpl-1.0 | mozilla public license | mozilla public license (version |v )?1 0
mpl | mozilla public license | mozilla public license
mpl-2.0 | license mpl | license mpl 2 0
epl-2.0 | eclipse public license | eclipse public license (version |v )?2( 0)?
epl-1.0 | eclipse public license | eclipse public license (version |v )?1( 0)?
epl | eclipse public license | eclipse public license
edl-1.0 | eclipse distribution license | eclipse distribution license( version| v)?( 1 0)?
cddl-1.1 | common development and distribution license | common development and distribution license( cddl)? (version |v )?1 1
cddl-1.0 | common development and distribution license | common development and distribution license( cddl)?( (version |v )?1 0)?
cpl-1.0 | common public license | common public license( (version |v )?1 0)?
cpal-1.0 | common public attribution license | common public attribution license( (version |v )?1 0)?
eupl-1.2 | european union public licen | european union public licen[cs]e (version |v ?)?1 2
eupl-1.1 | european union public licen | european union public licen[cs]e (version |v ?)?1 1
eupl | european union public licen | european union public licen[cs]e
cecill-2.1 | cecill | cecill (free software )?licen[cs]e( agreement)? (version |v )?2 1
cecill-b | cecill b licen | cecill b licen[cs]e
cecill-c | cecill c licen | cecill c licen[cs]e
cecill | cecill licen | cecill licen[cs]e
osl-3.0 | open software license | open software license( (version |v )?3 0)?
afl-3.0 | academic free license | academic free license( (version |v )?3 0)?
artistic-2.0 | artistic license | artistic license (version |v )?2( 0)?
artistic-1.0 | artistic license | artistic license (version |v )?1( 0)?
artistic | artistic license | (perl )?artistic license
bsl-1.0 | boost software license | boost software license( (version |v )?1 0)?
busl-1.1 | business source license | business source license( (version |v )?1 1)?
sspl-1.0 | server side public license | server side public license( (version |v )?1( 0)?)?
elastic-2.0 | elastic license | elastic license( (version |v )?2( 0)?)?
commons-clause | commons clause license | commons clause license condition( v?1 0)?
polyform-noncommercial | polyform noncommercial license | polyform noncommercial license( 1 0 0)?
polyform-small-business | polyform small business license | polyform small business license( 1 0 0)?
prosperity | prosperity public license | prosperity public license( 3 0 0)?
parity | parity public license | parity public license( 7 0 0)?
unlicense | released into the public domain | this is free and unencumbered software released into the public domain
unlicense | unlicense | (the |license )?unlicense
wtfpl | do what the fuck you want to public license | do what the fuck you want to public license( version 2)?
beerware | beer ware license | (the )?beer ware license( revision 42)?
psf-2.0 | python software foundation license | python software foundation license( agreement)?( version 2)?
python-2.0 | python license | (the )?python license( 2 0)?
php-3.01 | php license | (the )?php license( version 3 0 ?1)?
ruby | ruby license | (the )?ruby license
ruby | same license as ruby | same license as ruby
perl | same terms as perl | (license |licensed )?under the same terms as perl( itself)?( license)?
ofl-1.1 | open font license | (sil )?open font license( (version |v )?1 1)?
ofl-1.0 | open font license | (sil )?open font license (version |v )?1 0
ubuntu-font-1.0 | ubuntu font licen | ubuntu font licen[cs]e( version 1 0)?
lppl-1.3c | latex project public license | latex project public license( (version |v )?1 3c?)?
ms-pl | microsoft public license | microsoft public license( ms pl)?
ms-rl | microsoft reciprocal license | microsoft reciprocal license( ms rl)?
apsl-2.0 | apple public source license | apple public source license( (version |v )?2 0)?
ipl-1.0 | ibm public license | ibm public license( (version |v )?1 0)?
qpl-1.0 | q public license | q public license( (version |v )?1 0)?
npl-1.1 | netscape public license | netscape public license( (version |v )?1 [01])?
sissl | sun industry standards source license | sun industry standards source license( (version |v )?1 [12])?
spl-1.0 | sun public license | sun public license( (version |v )?1 0)?
w3c | w3c software | w3c software (notice and )?license
openssl | openssl license | (the )?openssl license
ssleay | ssleay license | (original )?ssleay license
curl | curl license | (the )?curl license
postgresql | postgresql licen | (the )?postgresql licen[cs]e
sleepycat | sleepycat license | (the )?sleepycat license
vim | vim license | (the )?vim license
ncsa | open source license | (university of illinois (ncsa )?|ncsa )open source license
ecl-2.0 | educational community license | educational community license( (version |v )?2 0)?
upl-1.0 | universal permissive license | universal permissive license( (version |v )?1 0)?
mulanpsl-2.0 | mulan permissive software license | mulan permissive software license( (version |v )?2)?
blueoak-1.0.0 | blue oak model license | blue oak model license( 1 0 0)?
odbl-1.0 | open database license | (odc )?open database license( odbl)?( (version |v )?1 0)?
odc-by-1.0 | open data commons attribution license | open data commons attribution license( (version |v )?1 0)?
pddl-1.0 | public domain dedication and licen | public domain dedication and licen[cs]e( pddl)?( (version |v )?1 0)?
cdla-permissive-2.0 | community data license agreement | community data license agreement permissive( (version |v )?[12] 0)?
cdla-sharing-1.0 | community data license agreement | community data license agreement sharing( (version |v )?1 0)?
ogl-uk-3.0 | open government licen | open government licen[cs]e( v?3 0)?
etalab-2.0 | licence ouverte | licence ouverte( open licence)?( (version |v )?2 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung( version)?( 2 0)?
openrail-m | openrail | (creativeml |bigscience )?openrail( ?m)? license
openrail-m | open rail | (creativeml |bigscience )?open rail( ?m)? license
openrail | responsible ai licen | responsible ai licen[cs]e
llama-community | community license agreement | llama [234]( [1-3])? community license agreement
gemma-terms | gemma license | gemma license
free-art-1.3 | free art license | free art license( 1 3)?
artlibre | licence art libre | licence art libre( 1 3)?
against-drm | against drm license | against drm license
against-drm | against drm 2 0 license | against drm 2 0 license
json | json license | (the )?json license
xfree86-1.1 | xfree86 license | xfree86 license( 1 1)?
fair | fair license | (the )?fair license
nasa-1.3 | nasa open source | nasa open source (software )?agreement( 1 3)? license
intel-simplified | intel simplified software license | intel simplified software license
sgi-b-2.0 | sgi free software license b | sgi free software license b( 2 0)?
zpl-2.1 | zope public license | zope public license( (version |v )?2 [01])?
opl-1.0 | open publication license | open publication license( v?1 0)?
oclc-2.0 | oclc research public license | oclc research public license( 2 0)?
rpl-1.5 | reciprocal public license | reciprocal public license( 1 5)?
proprietary | all rights reserved | copyright (c )?([0-9]{4} )?.{0,60}?all rights reserved
proprietary | all rights reserved | all rights reserved
proprietary | proprietary license | (under a |under the )?proprietary license
commercial | commercial license | (under a |under the )?commercial license
non-commercial | non commercial use only | (licensed )?for non commercial use only( license)?
public-domain | public domain | (released |dedicated |placed )?(in|into|to) the public domain
copyleft | copyleft license | (strong |weak )?copyleft license
reprint-permission | reprinted with permission | reprinted with permission( of the (author|publisher))?
reprint-permission | reprinted with the permission | reprinted with the permission( of the (author|publisher))?
no-copying | written permission | (may not|must not|cannot) be (reproduced|copied|distributed)( or [a-z]+)? without (prior )?written permission
warranty-disclaimer | without warranty of any kind | provided as is without warranty of any kind
licensed-from | under license from | used under license from
see-license | see the licen | see the licen[cs]e (file )?for (the )?(details|specific language governing permissions)
"""


def signatures() -> list[tuple[str, str, str]]:
    """(label, keyword, expression) in order of priority."""
    return [tuple(line.split(" | ")) for line in SIGNATURES.strip().splitlines()]
