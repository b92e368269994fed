"""Signature rules for licenses, in order of priority.

Each line reads ``label; keyword; pattern``. Patterns match texts in lower
case whose words, runs of letters and digits, stand one space apart:
``GPL-2.0+`` reads ``gpl 2 0``. They match whole words. The keyword starts at a word
of every match, so a text without it need not be searched.

Rules that stand earlier win: a match inside the match of an earlier rule does
not count. Long passages of license texts come first, then names with their
version or variant, then plain names.
"""

PASSAGES = r"""
mit; free of charge to any person; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
x11; the name of the x consortium; except as contained in this notice the name of the x consortium shall not be used in advertising
mit; portions of the software; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0; to deal in the software; to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
isc; with or without fee is hereby granted; permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd; with or without fee is hereby granted; permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause; advertising materials mentioning; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause; endorse or promote products derived; neither the names? of (?:\S+ ){1,12}?(?:may|nor the names of (?:its|their) contributors may) be used to endorse or promote products derived from this software without specific prior written permission
bsd; source and binary forms; redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
gpl-3.0; the free software foundation; under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
gpl-2.0; the free software foundation; under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-2.0; the free software foundation; under the terms of the gnu general public license version 2 (?:only )?as published by the free software foundation
lgpl-2.1; the free software foundation; under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0; the free software foundation; under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license
lgpl-2.0; the free software foundation; under the terms of the gnu library general public license as published by the free software foundation
agpl-3.0; the free software foundation; under the terms of the gnu affero general public license as published by the free software foundation
gfdl; distribute and or modify this document; copy distribute and or modify this document under the terms of the gnu free documentation license
gpl-3.0; free copyleft license; the gnu general public license is a free copyleft license for software and other kinds of works
apache-2.0; except in compliance with the license; licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0; terms and conditions for use reproduction; apache license version 2 0 january 2004 (?:\S+ ){0,6}terms and conditions for use reproduction and distribution
apache-2.0; licensed to the apache software foundation; licensed to the apache software foundation asf under one or more contributor license agreements
apache-1.1; the apache software foundation; this product includes software developed by the apache software foundation
mpl-2.0; subject to the terms of the mozilla public license; this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1; subject to the mozilla public license version 1 1; the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0; subject to the mozilla public license version 1 0; the contents of this file are subject to the mozilla public license version 1 0
epl-2.0; terms of the eclipse public license 2 0; made available under the terms of the eclipse public license 2 0
epl-1.0; terms of the eclipse public license v1 0; made available under the terms of the eclipse public license v1 0
cddl-1.0; common development and distribution license; the contents of this file are subject to the terms of the common development and distribution license
zlib; must not be misrepresented; the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng; png reference library; the png reference library is supplied as is
bsl-1.0; accompanying documentation covered by this license; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense; released into the public domain; this is free and unencumbered software released into the public domain
wtfpl; do what the fuck you want; you just do what the fuck you want to
cc0-1.0; associated a work with this deed; the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0; has waived all copyright; to the extent possible under law (?:\S+ ){1,12}?has waived all copyright and related (?:or neighboring )?rights
ofl-1.1; this font software is licensed; this font software is licensed under the sil open font license version 1 1
psf-2.0; psf hereby grants; psf hereby grants licensee a nonexclusive royalty free world wide license
openssl; openssl toolkit; this product includes software developed by the openssl project for use in the openssl toolkit
ssleay; eric young; this product includes cryptographic software written by eric young
php-3.01; includes php software; this product includes php software freely available from
postgresql; modify and distribute this software and its documentation; permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd; modify and distribute this software and its documentation; permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?(?:with or )?without fee is hereby granted
ncsa; deal with the software without restriction; to deal with the software without restriction
curl; copyright and permission notice; copyright and permission notice (?:\S+ ){0,20}?daniel stenberg
ijg; independent jpeg group; this software is based in part on the work of the independent jpeg group
ftl; freetype project; portions of this software are copyright (?:\S+ ){0,6}?the freetype project
json; used for good not evil; the software shall be used for good not evil
beerware; buy me a beer; you can buy me a beer in return
unicode; unicode data files; permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
w3c; w3c software; this work is being provided by the copyright holders under the following license (?:\S+ ){0,40}?w3c software
artistic-2.0; artistic license; the artistic license 2 0 (?:copyright (?:\S+ ){1,8}?)?everyone is permitted to copy
ms-pl; microsoft public license; this license governs use of the accompanying software (?:\S+ ){0,40}?microsoft public license
sspl-1.0; functionality of the program; you make the functionality of the program or a modified version available to third parties as a service
commons-clause; right to sell the software; the grant of rights under the license will not include and the license does not grant to you the right to sell the software
busl-1.1; change date; on the change date or the fourth anniversary of the first publicly available distribution
proprietary; strictly prohibited; unauthorized copying of this file via any medium is strictly prohibited
proprietary; proprietary and confidential; proprietary and confidential
"""

VERSIONS = r"""
gpl-3.0; gnu general public; gnu general public licen[cs]e (?:gpl )?(?:version |v )?v?3(?: 0)?
gpl-2.0; gnu general public; gnu general public licen[cs]e (?:gpl )?(?:version |v )?v?2(?: 0)?
gpl-1.0; gnu general public; gnu general public licen[cs]e (?:gpl )?(?:version |v )?v?1(?: 0)?
gpl-3.0; gpl; (?:gnu )?gpl (?:version |v )?v?3(?: 0)?(?: only| or later)?
gpl-2.0; gpl; (?:gnu )?gpl (?:version |v )?v?2(?: 0)?(?: only| or later)?
gpl-3.0; gplv3; gplv3
gpl-2.0; gplv2; gplv2
gpl-3.0; licenses gpl; gnu org licenses gpl 3 0
gpl-2.0; old licenses gpl; gnu org licenses old licenses gpl 2 0
lgpl-3.0; gnu lesser general public; gnu lesser general public licen[cs]e (?:version |v )?v?3(?: 0)?
lgpl-2.1; gnu lesser general public; gnu lesser general public licen[cs]e (?:version |v )?v?2 1
lgpl-2.0; gnu library general public; gnu library general public licen[cs]e (?:version |v )?v?2(?: 0)?
lgpl-3.0; lgpl; (?:gnu )?lgpl (?:version |v )?v?3(?: 0)?(?: only| or later)?
lgpl-2.1; lgpl; (?:gnu )?lgpl (?:version |v )?v?2 1(?: only| or later)?
lgpl-2.0; lgpl; (?:gnu )?lgpl (?:version |v )?v?2(?: 0)?(?: only| or later)?
lgpl-3.0; lgplv3; lgplv3
lgpl-2.1; lgplv2; lgplv2 1
agpl-3.0; affero general public; (?:gnu )?affero general public licen[cs]e (?:version |v )?v?3(?: 0)?
agpl-1.0; affero general public; affero general public licen[cs]e (?:version |v )?v?1(?: 0)?
agpl-3.0; agpl; agpl (?:version |v )?v?3(?: 0)?(?: only| or later)?
agpl-3.0; agplv3; agplv3
gfdl-1.3; gnu free documentation; gnu free documentation licen[cs]e (?:version |v )?v?1 3
gfdl-1.2; gnu free documentation; gnu free documentation licen[cs]e (?:version |v )?v?1 2
gfdl-1.1; gnu free documentation; gnu free documentation licen[cs]e (?:version |v )?v?1 1
gfdl-1.3; gfdl; gfdl 1 3(?: only| or later)?
gfdl-1.2; gfdl; gfdl 1 2(?: only| or later)?
apache-2.0; apache; apache (?:software )?licen[cs]e (?:version |v )?v?2(?: 0)?
apache-1.1; apache; apache (?:software )?licen[cs]e (?:version |v )?v?1 1
apache-1.0; apache; apache (?:software )?licen[cs]e (?:version |v )?v?1 0
apache-2.0; apache; apache 2(?: 0)?(?: licen[cs]ed?)?
apache-2.0; asl 2; asl 2 0
apache-2.0; apache org licenses; apache org licenses license 2 0
mit-0; mit no attribution; mit no attribution(?: license)?
mit-0; mit 0; mit 0
bsd-0; zero clause bsd; zero clause bsd(?: license)?
bsd-4-clause; bsd; (?:original|old|4 clause|four clause) bsd(?: license)?
bsd-3-clause; bsd; (?:new|modified|revised|3 clause|three clause) bsd(?: license)?
bsd-2-clause; bsd; (?:simplified|freebsd|2 clause|two clause) bsd(?: license)?
bsd-4-clause; bsd 4; bsd 4 clause
bsd-3-clause; bsd 3; bsd 3 clause
bsd-2-clause; bsd 2; bsd 2 clause
bsd-3-clause-clear; clear bsd; clear bsd(?: license)?
mpl-2.0; mozilla public; mozilla public licen[cs]e (?:version |v )?v?2(?: 0)?
mpl-1.1; mozilla public; mozilla public licen[cs]e (?:version |v )?v?1 1
mpl-1.0; mozilla public; mozilla public licen[cs]e (?:version |v )?v?1 0
mpl-2.0; mpl; mpl (?:version |v )?v?2(?: 0)?
mpl-1.1; mpl; mpl (?:version |v )?v?1 1
mpl-2.0; mozilla org mpl; mozilla org mpl 2 0
epl-2.0; eclipse public; eclipse public licen[cs]e (?:version |v )?v?2(?: 0)?
epl-1.0; eclipse public; eclipse public licen[cs]e (?:version |v )?v?1(?: 0)?
epl-2.0; epl; epl (?:version |v )?v?2(?: 0)?
epl-1.0; epl; epl (?:version |v )?v?1(?: 0)?
cddl-1.1; common development and distribution; common development and distribution licen[cs]e (?:cddl )?(?:version |v )?v?1 1
cddl-1.0; common development and distribution; common development and distribution licen[cs]e (?:cddl )?(?:version |v )?v?1 0
cddl-1.1; cddl; cddl (?:version |v )?v?1 1
cddl-1.0; cddl; cddl (?:version |v )?v?1 0
eupl-1.2; european union public; european union public licen[cs]e (?:eupl )?(?:version |v )?v?1 2
eupl-1.1; european union public; european union public licen[cs]e (?:eupl )?(?:version |v )?v?1 1
eupl-1.2; eupl; eupl (?:version |v )?v?1 2
eupl-1.1; eupl; eupl (?:version |v )?v?1 1
artistic-2.0; artistic license; artistic license (?:version |v )?2(?: 0)?
artistic-1.0; artistic license; artistic license (?:version |v )?1(?: 0)?
bsl-1.0; boost software; boost software licen[cs]e (?:version |v )?1(?: 0)?
afl-3.0; academic free; academic free licen[cs]e (?:version |v )?3(?: 0)?
afl-2.1; academic free; academic free licen[cs]e (?:version |v )?2 1
osl-3.0; open software license; open software license (?:version |v )?3(?: 0)?
osl-2.1; open software license; open software license (?:version |v )?2 1
ecl-2.0; educational community; educational community licen[cs]e (?:version |v )?2(?: 0)?
ofl-1.1; open font; (?:sil )?open font licen[cs]e (?:version |v )?1 1
ofl-1.1; ofl; ofl 1 1
odbl-1.0; open database license; open database license (?:odbl )?(?:version |v )?1(?: 0)?
apsl-2.0; apple public source; apple public source licen[cs]e (?:version |v )?2(?: 0)?
lppl-1.3; latex project public; latex project public licen[cs]e (?:version |v )?1 3c?
cecill-2.1; cecill; cecill 2 1
cecill-b; cecill; cecill b
cecill-c; cecill; cecill c
sspl-1.0; server side public; server side public licen[cs]e (?:version |v )?1?
elastic-2.0; elastic license; elastic license (?:version |v )?2(?: 0)?
busl-1.1; business source; business source licen[cs]e (?:version |v )?1 1
polyform-noncommercial; polyform; polyform noncommercial(?: license)?
polyform-shield; polyform; polyform shield(?: license)?
polyform-small-business; polyform; polyform small business(?: license)?
openrail-m; openrail; (?:creativeml |bigscience |bigcode )?openrail m(?: license)?
cc0-1.0; cc0; cc0(?: 1 0)?(?: universal)?
cc0-1.0; publicdomain zero; creativecommons org publicdomain zero 1 0
cc-pdm-1.0; publicdomain mark; creativecommons org publicdomain mark 1 0
cc-by-nc-sa; cc by nc sa; cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd; cc by nc nd; cc by nc nd(?: [1-4] [05])?
cc-by-nc; cc by nc; cc by nc(?: [1-4] [05])?
cc-by-nd; cc by nd; cc by nd(?: [1-4] [05])?
cc-by-sa; cc by sa; cc by sa(?: [1-4] [05])?
cc-by-4.0; cc by; cc by 4 0
cc-by-3.0; cc by; cc by 3 0
cc-by-2.5; cc by; cc by 2 5
cc-by-2.0; cc by; cc by 2 0
cc-by-nc-sa; creativecommons org licenses; creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd; creativecommons org licenses; creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc; creativecommons org licenses; creativecommons org licenses by nc [1-4] [05]
cc-by-nd; creativecommons org licenses; creativecommons org licenses by nd [1-4] [05]
cc-by-sa; creativecommons org licenses; creativecommons org licenses by sa [1-4] [05]
cc-by; creativecommons org licenses; creativecommons org licenses by [1-4] [05]
cc-by-nc-sa; creative commons; creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?
cc-by-nc-nd; creative commons; creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported)?
cc-by-nc; creative commons; creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?
cc-by-nd; creative commons; creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported)?
cc-by-sa; creative commons; creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?
cc-by; creative commons; creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?
"""

NAMES = r"""
lgpl; gnu lesser general public; gnu lesser general public licen[cs]e
lgpl; gnu library general public; gnu library general public licen[cs]e
lgpl; lgpl; (?:gnu )?lgpl
agpl; affero general public; (?:gnu )?affero general public licen[cs]e
agpl; agpl; (?:gnu )?agpl
gfdl; gnu free documentation; gnu free documentation licen[cs]e
gfdl; gfdl; (?:gnu )?gfdl
gpl; gnu general public; gnu general public licen[cs]e
gpl; gpl; (?:gnu )?gpl
gpl; gnu org; gnu org (?:copyleft|licenses) gpl(?: html)?
apache; apache; apache (?:software )?licen[cs]e
mit; mit licen; mit licen[cs]ed?
mit; licensed under; licensed under (?:the )?mit
mit; opensource org; opensource org licenses mit(?: license)?(?: php)?
mit; expat; expat licen[cs]e
x11; x11; x11 licen[cs]e
isc; isc; isc licen[cs]ed?
isc; opensource org; opensource org licenses isc
bsd; bsd; bsd(?: style)? licen[cs]ed?
bsd; opensource org; opensource org licenses bsd license
mpl; mozilla public; mozilla public licen[cs]e
epl; eclipse public; eclipse public licen[cs]e
cpl; common public license; common public license
ipl; ibm public; ibm public licen[cs]e
cddl; common development and distribution; common development and distribution licen[cs]e
cddl; cddl; cddl
eupl; european union public; european union public licen[cs]e
eupl; eupl; eupl
artistic; artistic license; (?:perl |clarified )?artistic license
zlib; zlib; zlib(?: libpng)? licen[cs]e
libpng; libpng; libpng licen[cs]e
bsl-1.0; boost software; boost software licen[cs]e
unlicense; unlicense; unlicense
unlicense; unlicense org; unlicense org
wtfpl; wtfpl; wtfpl
wtfpl; do what the fuck you want; do what the fuck you want to public license
ofl; open font; (?:sil )?open font licen[cs]e
psf; python software foundation; python software foundation licen[cs]e
python; python license; python license
php; php license; php license
ruby; ruby license; ruby license
vim; vim license; vim license
openssl; openssl license; openssl license
postgresql; postgresql license; postgresql license
ncsa; illinois; university of illinois ncsa open source license
ncsa; ncsa; ncsa (?:open source )?licen[cs]e
ms-pl; microsoft public; microsoft public licen[cs]e
ms-pl; ms pl; ms pl
ms-rl; microsoft reciprocal; microsoft reciprocal licen[cs]e
ms-rl; ms rl; ms rl
apsl; apple public source; apple public source licen[cs]e
qpl; q public; q public licen[cs]e
sleepycat; sleepycat; sleepycat licen[cs]e
zpl; zope public; zope public licen[cs]e
sissl; sun industry standards; sun industry standards source licen[cs]e
spl; sun public; sun public licen[cs]e
npl; netscape public; netscape public licen[cs]e
nasa; nasa open source; nasa open source agreement
upl; universal permissive; universal permissive licen[cs]e
afl; academic free; academic free licen[cs]e
osl; open software license; open software license
ecl; educational community; educational community licen[cs]e
efl; eiffel forum; eiffel forum licen[cs]e
rpl; reciprocal public; reciprocal public licen[cs]e
lppl; latex project public; latex project public licen[cs]e
w3c; w3c; w3c (?:software )?(?:notice and )?licen[cs]e
unicode; unicode license; unicode license(?: agreement)?
icu; icu license; icu license
tcl; tcl; tcl tk licen[cs]e
cecill; cecill; cecill
mulan; mulan; mulan (?:psl|permissive software license)
beerware; beerware; beerware
odbl; open database license; open database license
odbl; odbl; odbl
odc-by; open data commons; open data commons attribution licen[cs]e
pddl; open data commons; open data commons public domain dedication(?: and licen[cs]e)?
cdla; community data license; community data license agreement
sspl; server side public; server side public licen[cs]e
elastic; elastic license; elastic license
busl; business source; business source licen[cs]e
commons-clause; commons clause; commons clause
openrail; openrail; openrail(?: license)?
llama; llama; llama (?:[23] (?:[123] )?)?community licen[cs]e(?: agreement)?
cc; creative commons; creative commons licen[cs]ed?
public-domain; public domain; (?:in|into|to) the public domain
public-domain; public domain; public domain (?:dedication|software|work)
all-rights-reserved; all rights reserved; all rights reserved
"""
