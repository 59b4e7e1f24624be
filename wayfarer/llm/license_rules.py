"""Signature rules for license notices, strongest section first.

Rules are written for normalized text: lower-case words joined by one space, all
punctuation gone, so ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
Each line holds a label, the keyword without which the rule can't match, and the pattern,
which matches whole words only.
"""

#: Sections in falling priority, with the confidence that a detection of each gives.
SECTIONS = {"tag": 1.0, "text": 1.0, "notice": 0.9, "link": 0.8, "name": 0.7, "hint": 0.4}

TAG = r"""
mit identifier (?:spdx )?license identifier mit
mit-0 identifier (?:spdx )?license identifier mit 0
apache-2.0 identifier (?:spdx )?license identifier apache 2 0
apache-1.1 identifier (?:spdx )?license identifier apache 1 1
bsd-2-clause identifier (?:spdx )?license identifier bsd 2 clause
bsd-3-clause identifier (?:spdx )?license identifier bsd 3 clause
bsd-4-clause identifier (?:spdx )?license identifier bsd 4 clause
0bsd identifier (?:spdx )?license identifier 0bsd
isc identifier (?:spdx )?license identifier isc
zlib identifier (?:spdx )?license identifier zlib
bsl-1.0 identifier (?:spdx )?license identifier bsl 1 0
gpl-2.0-only identifier (?:spdx )?license identifier gpl 2 0(?: only)?
gpl-2.0-or-later identifier (?:spdx )?license identifier gpl 2 0 or later
gpl-3.0-only identifier (?:spdx )?license identifier gpl 3 0(?: only)?
gpl-3.0-or-later identifier (?:spdx )?license identifier gpl 3 0 or later
lgpl-2.1-only identifier (?:spdx )?license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later identifier (?:spdx )?license identifier lgpl 2 1 or later
lgpl-3.0-only identifier (?:spdx )?license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later identifier (?:spdx )?license identifier lgpl 3 0 or later
agpl-3.0-only identifier (?:spdx )?license identifier agpl 3 0(?: only)?
agpl-3.0-or-later identifier (?:spdx )?license identifier agpl 3 0 or later
mpl-1.1 identifier (?:spdx )?license identifier mpl 1 1
mpl-2.0 identifier (?:spdx )?license identifier mpl 2 0(?: no copyleft exception)?
epl-1.0 identifier (?:spdx )?license identifier epl 1 0
epl-2.0 identifier (?:spdx )?license identifier epl 2 0
cddl-1.0 identifier (?:spdx )?license identifier cddl 1 0
eupl-1.2 identifier (?:spdx )?license identifier eupl 1 2
unlicense identifier (?:spdx )?license identifier unlicense
wtfpl identifier (?:spdx )?license identifier wtfpl
cc0-1.0 identifier (?:spdx )?license identifier cc0 1 0
cc-by-4.0 identifier (?:spdx )?license identifier cc by 4 0
cc-by-sa-4.0 identifier (?:spdx )?license identifier cc by sa 4 0
ofl-1.1 identifier (?:spdx )?license identifier ofl 1 1
artistic-2.0 identifier (?:spdx )?license identifier artistic 2 0
postgresql identifier (?:spdx )?license identifier postgresql
"""

TEXT = r"""
mit deal permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit copyright the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsd redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd redistributions redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause endorse neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc fee permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc fee permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
postgresql fee permission to use copy modify and distribute this software and its documentation for any purpose without fee
zlib misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib warranty this software is provided as is without any express or implied warranty in no event will the authors be held liable
apache-2.0 compliance you may not use this file except in compliance with the license
apache-2.0 perpetual each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl redistribute you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
gpl merchantability without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license
gpl verbatim everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
lgpl redistribute you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl redistribute you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl-2.0-or-later option either version 2 of the license or at your option any later version
gpl-3.0-or-later option either version 3 of the license or at your option any later version
lgpl-2.1-or-later option either version 2 1 of the license or at your option any later version
mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 contents the contents of this file are subject to the mozilla public license version 1 1
epl accompanying this program and the accompanying materials are made available under the terms of the eclipse public license
cddl common the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 organization permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense unencumbered this is free and unencumbered software released into the public domain
wtfpl fuck you just do what the fuck you want to
cc0-1.0 associated the person who associated a work with this deed has dedicated the work to the public domain
ofl-1.1 font this font software is licensed under the sil open font license version 1 1
cc-by appropriate you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-sa remix if you remix transform or build upon the material you must distribute your contributions under the same license as the original
cc-by-nc commercial you may not use the material for commercial purposes
cc-by-nd distribute if you remix transform or build upon the material you may not distribute the modified material
openssl openssl this product includes software developed by the openssl project for use in the openssl toolkit
proprietary confidential this (?:software|document|material) is (?:the )?(?:confidential and proprietary|proprietary and confidential)(?: information)?
proprietary prohibited unauthorized (?:copying|use|reproduction|distribution) of this (?:file|work|document|material|software)(?: [^ ]+){0,6} is strictly prohibited
"""

NOTICE = r"""
apache-2.0 apache (?:licensed|released|distributed|available|made available) under (?:the )?(?:terms of )?(?:the )?apache (?:software )?license(?: version)? 2(?: 0)?
apache apache (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?apache (?:software )?license
mit mit (?:licensed|released|distributed|available|made available) under (?:the )?(?:terms of )?(?:the )?mit(?: x11)?(?: license)?
mit expat (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?expat license
bsd-2-clause bsd (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?(?:2 clause|two clause|simplified|freebsd) bsd(?: license)?
bsd-3-clause bsd (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?(?:3 clause|three clause|new|modified|revised) bsd(?: license)?
bsd bsd (?:licensed|released|distributed|available) under (?:the |a )?(?:terms of the )?bsd(?: style)?(?: license)?
gpl-2.0 gnu (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?gnu general public license(?: as published by the free software foundation)? (?:version|v) ?2(?: 0)?
gpl-3.0 gnu (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?gnu general public license(?: as published by the free software foundation)? (?:version|v) ?3(?: 0)?
gpl-2.0 gplv2 (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?gplv2
gpl-3.0 gplv3 (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?gplv3
gpl gpl (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?gpl
lgpl lgpl (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?lgpl
agpl agpl (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?agpl
lgpl lesser (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?gnu lesser general public license
agpl affero (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?gnu affero general public license
mpl-2.0 mozilla (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?mozilla public license(?: version)? (?:v ?)?2 0
epl eclipse (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?eclipse public license
isc isc (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?isc license
zlib zlib (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?zlib(?: libpng)? license
unlicense unlicense (?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?unlicense
cc-by-nc-nd cc (?:licensed|released|distributed|available) under (?:a |the )?cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa cc (?:licensed|released|distributed|available) under (?:a |the )?cc by nc sa(?: [1-4] [05])?
cc-by-nc cc (?:licensed|released|distributed|available) under (?:a |the )?cc by nc(?: [1-4] [05])?
cc-by-nd cc (?:licensed|released|distributed|available) under (?:a |the )?cc by nd(?: [1-4] [05])?
cc-by-sa cc (?:licensed|released|distributed|available) under (?:a |the )?cc by sa(?: [1-4] [05])?
cc-by cc (?:licensed|released|distributed|available) under (?:a |the )?cc by(?: [1-4] [05])?
cc-by-nc-nd creative licensed under (?:a |the )?creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa creative licensed under (?:a |the )?creative commons attribution non ?commercial share ?alike
cc-by-nc creative licensed under (?:a |the )?creative commons attribution non ?commercial
cc-by-nd creative licensed under (?:a |the )?creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa creative licensed under (?:a |the )?creative commons attribution share ?alike
cc-by creative licensed under (?:a |the )?creative commons attribution
odbl database (?:licensed|made available|released) under (?:the )?open database license
public-domain domain (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain (?:this|the) (?:work|text|file|code|software|document|book) is in the public domain
dual-mit-apache-2.0 mit (?:dual )?licensed under (?:either )?(?:the )?(?:mit (?:license )?(?:or|and) (?:the )?apache|apache(?: license)?(?: version)?(?: 2 0)? (?:or|and) (?:the )?mit)(?: license)?
proprietary permission no part of this (?:publication|book|work|document) may be reproduced(?: [^ ]+){0,20} without (?:the )?(?:prior )?(?:written )?permission
proprietary permission (?:reproduced|reprinted|used) (?:with|by) (?:kind )?permission
proprietary permission may not be (?:copied|reproduced|published|broadcast|rewritten|redistributed)(?: [^ ]+){0,8} without (?:prior )?(?:written )?permission
"""

LINK = r"""
mit opensource opensource org licenses mit(?: license)?(?: php| html)?
bsd-2-clause opensource opensource org licenses bsd 2 clause
bsd-3-clause opensource opensource org licenses bsd 3 clause
isc opensource opensource org licenses isc
artistic-2.0 opensource opensource org licenses artistic 2 0
apache-2.0 apache apache org licenses license 2 0(?: txt| html)?
apache-1.1 apache apache org licenses license 1 1
gpl-2.0 gnu gnu org licenses (?:old licenses )?gpl 2 0(?: [^ ]+)?
gpl-3.0 gnu gnu org licenses gpl 3 0(?: [^ ]+)?
gpl gnu gnu org (?:licenses|copyleft) gpl(?: html| txt)?
lgpl gnu gnu org (?:licenses|copyleft) (?:old licenses )?lgpl(?: [^ ]+)?
agpl gnu gnu org licenses agpl(?: [^ ]+)?
gfdl gnu gnu org (?:licenses|copyleft) fdl(?: [^ ]+)?
mpl-2.0 mozilla mozilla org mpl 2 0
mpl mozilla mozilla org mpl
epl-2.0 eclipse eclipse org legal epl 2 0
epl-1.0 eclipse eclipse org legal epl v10
bsl-1.0 boost boost org license 1 0 txt
unlicense unlicense unlicense org
wtfpl wtfpl wtfpl net
ofl-1.1 sil scripts sil org ofl
cc0-1.0 creativecommons creativecommons org publicdomain zero 1 0
public-domain creativecommons creativecommons org publicdomain mark 1 0
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc creativecommons creativecommons org licenses by nc [1-4] [05]
cc-by-nd creativecommons creativecommons org licenses by nd [1-4] [05]
cc-by-sa creativecommons creativecommons org licenses by sa [1-4] [05]
cc-by creativecommons creativecommons org licenses by [1-4] [05]
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
pddl opendatacommons opendatacommons org licenses pddl
"""

NAME = r"""
mit mit (?:the )?mit (?:x11 )?licen[cs]e
mit-0 mit mit no attribution
mit expat expat licen[cs]e
x11 x11 x11 licen[cs]e
apache-2.0 apache apache (?:software )?licen[cs]e(?: version)? (?:v ?)?2(?: 0)?
apache-1.1 apache apache (?:software )?licen[cs]e(?: version)? 1 1
apache apache apache (?:software )?licen[cs]e
bsd-2-clause bsd (?:2 clause|two clause|simplified|freebsd) bsd licen[cs]e
bsd-3-clause bsd (?:3 clause|three clause|new|modified|revised) bsd licen[cs]e
bsd-4-clause bsd (?:4 clause|four clause|original) bsd licen[cs]e
0bsd 0bsd 0bsd
bsd bsd bsd(?: style)? licen[cs]e
isc isc isc licen[cs]e
zlib zlib zlib(?: libpng)? licen[cs]e
bsl-1.0 boost boost software licen[cs]e
busl business business source licen[cs]e
sspl server server side public licen[cs]e
elastic elastic elastic licen[cs]e(?: 2 0)?
gpl-2.0-or-later gnu gnu general public licen[cs]e (?:version |v ?)?2(?: 0)? or (?:any )?later(?: version)?
gpl-3.0-or-later gnu gnu general public licen[cs]e (?:version |v ?)?3(?: 0)? or (?:any )?later(?: version)?
gpl-2.0 gnu gnu general public licen[cs]e (?:version |v ?)?2(?: 0)?
gpl-3.0 gnu gnu general public licen[cs]e (?:version |v ?)?3(?: 0)?
gpl-2.0 gpl (?:gnu )?gpl (?:version |v ?)?2(?: 0)?
gpl-3.0 gpl (?:gnu )?gpl (?:version |v ?)?3(?: 0)?
gpl-2.0 gplv2 gplv2
gpl-3.0 gplv3 gplv3
gpl gnu gnu general public licen[cs]e
gpl gpl gnu gpl
lgpl-2.1 lesser gnu lesser general public licen[cs]e (?:version |v ?)?2 1
lgpl-3.0 lesser gnu lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?
lgpl lesser gnu lesser general public licen[cs]e
lgpl library gnu library general public licen[cs]e
lgpl-2.1 lgpl lgpl (?:version |v ?)?2 1
lgpl-3.0 lgpl lgpl (?:version |v ?)?3(?: 0)?
lgpl-2.1 lgplv2 lgplv2(?: 1)?
lgpl-3.0 lgplv3 lgplv3
agpl-3.0 affero (?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)?
agpl affero (?:gnu )?affero general public licen[cs]e
agpl-3.0 agplv3 agplv3
gfdl gnu gnu free documentation licen[cs]e
mpl-2.0 mozilla mozilla public licen[cs]e(?: version)? (?:v ?)?2 0
mpl-1.1 mozilla mozilla public licen[cs]e(?: version)? (?:v ?)?1 1
mpl mozilla mozilla public licen[cs]e
epl-2.0 eclipse eclipse public licen[cs]e(?: version)? (?:v ?)?2 0
epl-1.0 eclipse eclipse public licen[cs]e(?: version)? (?:v ?)?1 0
epl eclipse eclipse public licen[cs]e
cddl common common development and distribution licen[cs]e
cpl common common public licen[cs]e
eupl european european union public licen[cs]e
ms-pl microsoft microsoft public licen[cs]e
ms-rl microsoft microsoft reciprocal licen[cs]e
artistic artistic (?:perl )?artistic licen[cs]e(?: 2 0| 1 0)?
psf python python software foundation licen[cs]e
php php php licen[cs]e(?: version)?(?: 3 01?)?
ruby ruby ruby licen[cs]e
openssl openssl openssl licen[cs]e
postgresql postgresql postgresql licen[cs]e
w3c w3c w3c software(?: notice and)? licen[cs]e
unicode unicode unicode(?: inc)? licen[cs]e(?: agreement)?
ofl-1.1 sil sil open font licen[cs]e
ofl open open font licen[cs]e
odbl open open database licen[cs]e
ogl open open government licen[cs]e(?: v| version)?(?: [1-3] 0)?
opl open open publication licen[cs]e
openrail openrail (?:creativeml )?openrail(?: m| d| s| ms)?
llama llama llama (?:[23] )?(?:[0-9] )?community licen[cs]e
gemma gemma gemma terms of use
unlicense unlicense the unlicense
wtfpl wtfpl wtfpl
beerware beer beer ware licen[cs]e
beerware beerware beerware(?: licen[cs]e)?
jquery jquery jquery licen[cs]e
ijg jpeg independent jpeg group
cc0-1.0 cc0 cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd cc cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa cc cc by nc sa(?: [1-4] [05])?
cc-by-nc cc cc by nc(?: [1-4] [05])?
cc-by-nd cc cc by nd(?: [1-4] [05])?
cc-by-sa cc cc by sa(?: [1-4] [05])?
cc-by cc cc by [1-4] [05]
cc-by-nc-nd creative creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa creative creative commons attribution non ?commercial share ?alike
cc-by-nc creative creative commons attribution non ?commercial
cc-by-nd creative creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa creative creative commons attribution share ?alike
cc-by creative creative commons attribution
"""

HINT = r"""
cc creative creative commons(?: licen[cs]e)?
gpl gpl gpl
lgpl lgpl lgpl
agpl agpl agpl
public-domain domain public domain
open-source open open source licen[cs]e
free-software free free software licen[cs]e
proprietary proprietary proprietary (?:and confidential|licen[cs]e|software)
copyright copyright copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)?[0-9]{2})?
copyright copyright (?:c )?copyright (?:by|held by|owned by) [^ ]+
trademark trademark is a (?:registered )?trademark of
trademark trademarks are (?:registered )?trademarks of
terms terms (?:terms of service|terms of use|terms and conditions) apply
license license see (?:the )?license(?: [^ ]+)? for (?:more )?(?:details|the specific language|more information)
license license subject to (?:the )?(?:following )?license(?: terms| agreement)?
license agreement end user licen[cs]e agreement
license eula eula
"""

#: Phrases that are always reported, even inside a longer and stronger detection.
PHRASES = r"""
cc-by cc cc by
gpl public general public license
reserved reserved all rights reserved
"""
