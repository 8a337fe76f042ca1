"""Rules for the licences' own texts, file headers, addresses and short wordings.

Each rule has a label, a gate word that every match holds, and a pattern over
lower-case words separated by single spaces, as texts are searched.
"""

from __future__ import annotations

#: Sentences that stand only in the text of a licence or in the notice that it asks for.
TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge(?: to any person obtaining a copy(?: of this software)?)?(?! to any person or)"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"
                             " and without a written agreement is hereby granted"),
    ("mit-0", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
                        " the software to deal in the software without restriction including without limitation the rights to use copy modify merge"
                        " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished"
                        " to do so(?! subject)"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms(?: with or without modification(?: are permitted)?)?"),
    ("bsd-3-clause", "endorse", "neither the names? of (?:\\S+ ){1,20}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to public licen[sc]e"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "reproduction", "terms and conditions for use reproduction and distribution 1 definitions licen[sc]e shall mean"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one"),
    ("mpl-2.0", "incompatible", "this source code form is incompatible with secondary licen[sc]es"),
    ("gpl-2.0", "freedom", "the licen[sc]es for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "copyleft", "the gnu general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works"),
    ("agpl-3.0", "affero", "the gnu affero general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works"),
    ("lgpl-2.1", "lesser", "this is the first released version of the lesser gpl"),
    ("lgpl-3.0", "lesser", "this version of the gnu lesser general public licen[sc]e incorporates the terms and conditions of version 3"),
    ("gfdl", "documentation", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("gpl-1.0-or-later", "gnu", "gnu general public licen[sc]e as published by the free software foundation either version 1(?: of the licen[sc]e)? or at your option any later version"),
    ("gpl-2.0-or-later", "gnu", "gnu general public licen[sc]e as published by the free software foundation either version 2(?: of the licen[sc]e)? or at your option any later version"),
    ("gpl-3.0-or-later", "gnu", "gnu general public licen[sc]e as published by the free software foundation either version 3(?: of the licen[sc]e)? or at your option any later version"),
    ("gpl-2.0", "gnu", "gnu general public licen[sc]e version 2 (?:only )?as published by the free software foundation"),
    ("lgpl-2.1-or-later", "lesser", "gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1(?: of the licen[sc]e)? or at your option any later version"),
    ("lgpl-3.0-or-later", "lesser", "gnu lesser general public licen[sc]e as published by the free software foundation either version 3(?: of the licen[sc]e)? or at your option any later version"),
    ("lgpl-2.0-or-later", "library", "gnu library general public licen[sc]e as published by the free software foundation either version 2(?: of the licen[sc]e)? or at your option any later version"),
    ("agpl-3.0-or-later", "affero", "gnu affero general public licen[sc]e as published by the free software foundation either version 3(?: of the licen[sc]e)? or at your option any later version"),
    ("cc", "licensor", "the licensor offers the licensed material as is and as available"),
    ("cc0-1.0", "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("proprietary", "unauthorized", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("all-rights-reserved", "reproduced", "no part of this (?:publication|book|work) may be reproduced"),
]

#: Addresses of licences, with their dots and slashes read as spaces.
ADDRESSES = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc(?: license)?"),
    ("zlib", "opensource", "opensource org licenses? zlib(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd", "opensource", "opensource org licenses? bsd license"),
    ("gpl-2.0", "opensource", "opensource org licenses? gpl 2 0"),
    ("gpl-3.0", "opensource", "opensource org licenses? gpl 3 0"),
    ("lgpl-2.1", "opensource", "opensource org licenses? lgpl 2 1"),
    ("lgpl-3.0", "opensource", "opensource org licenses? lgpl 3 0"),
    ("agpl-3.0", "opensource", "opensource org licenses? agpl 3 0"),
    ("mpl-2.0", "opensource", "opensource org licenses? mpl 2 0"),
    ("epl-2.0", "opensource", "opensource org licenses? epl 2 0"),
    ("artistic-2.0", "opensource", "opensource org licenses? artistic(?: license)? 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl(?! [123] 0 )"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)(?! [23] [01] )"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl 3 0"),
    ("agpl", "gnu", "gnu org licenses agpl(?! 3 0 )"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla org mpl (?:mpl )?1 1"),
    ("mpl", "mozilla", "mozilla org mpl(?! (?:mpl )?[12] )"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("boost", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl(?: 1 0)?"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by(?: 1 0)?"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl(?: 1 0)?"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
]

#: Names of licences that have no versions worth telling apart, and short ways to state a licence.
WORDINGS = [
    # "mit" is also a German word, so it needs a licence's words around it.
    ("mit", "mit", "mit(?: x11)? licen[sc]ed"),
    ("mit", "mit", "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?mit(?: licen[sc]e)?"),
    ("mit", "mit", "mit style licen[sc]e"),
    ("mit", "apache", "mit(?= (?:and |or )?apache (?:version |v )?v?2(?: 0)?(?! \\d) )"),
    ("mit", "apache", "(?<= apache (?:version |v )?v?2(?: 0)? (?:and |or ))mit"),
    ("mit", "x11", "x11 licen[sc]e"),
    ("apache-2.0", "apache", "apache (?:2 0|(?:version |v )2(?: 0)?|v2(?: 0)?)(?! \\d)(?: licen[sc]ed?)?"),
    ("apache", "apache", "apache licen[sc]ed"),
    ("apache", "apache", "licen[sc]ed under (?:the )?apache(?! (?:software )?licen[sc]e)(?! (?:version |v )?v?[12])"),
    ("bsd", "bsd", "bsd licen[sc]ed"),
    ("bsd", "bsd", "licen[sc]ed under (?:the )?(?:terms of )?(?:the )?bsd(?! [234] clause)(?: licen[sc]e)?"),
    ("isc", "isc", "isc licen[sc]ed"),
    ("isc", "isc", "licen[sc]ed under (?:the )?isc(?: licen[sc]e)?"),
    ("cc", "commons", "(?:under|with) a creative commons licen[sc]e"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("psf", "python", "python software foundation licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("cpl", "common", "common public licen[sc]e"),
    ("ipl", "ibm", "ibm public licen[sc]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[sc]e"),
    ("w3c", "w3c", "w3c software (?:notice and )?(?:document )?licen[sc]e"),
    ("unicode", "unicode", "unicode licen[sc]e(?: agreement)?"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("ruby", "ruby", "ruby licen[sc]e"),
    ("perl", "perl", "same terms as perl itself"),
    ("cecill", "cecill", "cecill(?: [abc])? (?:free software )?licen[sc]e"),
    ("beerware", "beer", "beer ware licen[sc]e"),
    ("busl", "business", "business source licen[sc]e"),
    ("sspl", "server", "server side public licen[sc]e"),
    ("elastic", "elastic", "elastic licen[sc]e"),
    ("polyform", "polyform", "polyform (?:noncommercial|small business|shield|strict|free trial) licen[sc]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[sc]e"),
    ("cdla", "community", "community data licen[sc]e agreement"),
    ("openrail", "openrail", "(?:creativeml |bigcode |bigscience )?openrail(?: [ms])?(?: licen[sc]e)?"),
    ("ogl", "government", "open government licen[sc]e"),
    ("etalab", "ouverte", "licence ouverte"),
    ("non-commercial", "commercial", "(?:free )?for non commercial use only"),
]
