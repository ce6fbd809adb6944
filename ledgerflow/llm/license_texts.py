"""Wording of common software and content licences.

Each licence is given as the passages that tell it from the others; wording that several
licences share, such as a general disclaimer of warranty, is left out. Square brackets hold
the phrases that a passage must contain; the rest varies between files. Case and punctuation
do not count.
"""

# Short phrases that name a licence.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

PASSAGES = {
    "mit": [
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "[The above copyright notice and this permission notice] shall be included [in all copies or substantial portions of the "
        "Software]",
    ],
    "isc": [
        "[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted], "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "[Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted], "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "bsd": [
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that the "
        "following conditions are met",
        "[Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer]",
        "[Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer] in the documentation and/or other materials provided with the distribution",
        "[This software is provided by the copyright holders and contributors as is and any express or implied warranties], "
        "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed",
    ],
    "bsd-3-clause": [
        "may [be used to endorse or promote products derived from this software without specific prior written permission]",
    ],
    "apache-2.0": [
        "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in compliance with the "
        "License",
        "[Apache License Version 2.0], January 2004",
        "Subject to the terms and conditions of this License, [each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license] to reproduce, prepare Derivative Works of",
    ],
    "gpl": [
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation",
        "This program is [free software]; you can redistribute it and/or modify it under the terms of version 2 of the "
        "[GNU General Public License] as published by the Free Software Foundation",
        "[The GNU General Public License is a free, copyleft license for software] and other kinds of works",
    ],
    "lgpl": [
        "under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
        "under the terms of the [GNU Library General Public License] as published by the Free Software Foundation",
    ],
    "agpl": ["under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0"],
    "epl": ["made available under the terms of the [Eclipse Public License]"],
    "bsl-1.0": [
        "[Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software] and "
        "accompanying documentation covered by this license",
        "Distributed under the [Boost Software License]",
    ],
    "zlib": [
        "[Permission is granted to anyone to use this software for any purpose], including commercial applications, and to alter "
        "it and redistribute it freely",
        "[Altered source versions must be plainly marked as such], and must not be misrepresented as being the original software",
    ],
    "unlicense": ["This is [free and unencumbered software released into the public domain]"],
    "cc0": ["dedicated to the public domain under [CC0]"],
    "cc-by": ["licensed under a [Creative Commons Attribution]"],
    "cc-by-nc": ["licensed under [CC BY NC]", "licensed under a [Creative Commons Attribution NonCommercial]"],
    "cc-by-sa": ["licensed under [CC BY SA]", "licensed under a [Creative Commons Attribution ShareAlike]"],
    "reserved": ["[All rights reserved]"],
}
