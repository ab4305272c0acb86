"""Parsing and analysis for the seven kinds of line-oriented log.

Functions in this package take *lines*: a DataFrame of ``log_id``, ``seq`` and ``line`` in any
order, where rows with the same ``log_id`` and ``seq`` are duplicates.
"""

from linewise.logs.amounts import AMOUNT
from linewise.logs.packs import PACK
from linewise.logs.ranges import RANGE
from linewise.logs.rounds import ROUND
from linewise.logs.shells import SHELL
from linewise.logs.signals import SIGNAL
from linewise.logs.yards import YARD

LOG_KINDS = (AMOUNT, ROUND, PACK, RANGE, YARD, SIGNAL, SHELL)
