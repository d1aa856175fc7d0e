"""Public license notices to look for, each with the phrases it must hold."""

from __future__ import annotations

# Label, notice, and the phrases without which a similar text is another license.
NOTICES = [
    ("mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without "
     "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software",
     ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    ("isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies",
     ["with or without fee is hereby granted"]),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("apache-2",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
     "except in compliance with the License. You may obtain a copy of the License at",
     ["apache license version 2"]),
    ("gpl-2",
     "This program is free software; you can redistribute it and/or modify it under the terms of "
     "the GNU General Public License as published by the Free Software Foundation; either version 2 "
     "of the License, or (at your option) any later version",
     ["gnu general public license", "version 2 of the license"]),
    ("gpl-3",
     "This program is free software: you can redistribute it and/or modify it under the terms of "
     "the GNU General Public License as published by the Free Software Foundation, either version 3 "
     "of the License, or (at your option) any later version",
     ["gnu general public license", "version 3 of the license"]),
    ("gpl-2", "licensed under the GNU General Public License, version 2",
     ["gnu general public license version 2"]),
    ("gpl-3", "licensed under the GNU General Public License, version 3",
     ["gnu general public license version 3"]),
    ("lgpl",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation",
     ["gnu lesser general public license"]),
    ("agpl",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation",
     ["gnu affero general public license"]),
    ("mpl-2",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
     "of the MPL was not distributed with this file, You can obtain one at",
     ["mozilla public license v 2 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["unencumbered software released into the public domain"]),
    ("boost", "Distributed under the Boost Software License, Version 1.0",
     ["boost software license"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution 4 0"]),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
     ["creative commons attribution sharealike 4 0"]),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     ["creative commons attribution noncommercial 4 0"]),
    ("cc-by", "licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
]

# Short statements that count wherever their words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
