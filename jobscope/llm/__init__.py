"""Operators that prepare web text for training language models.

Each module holds one operator with its general interface; `queries` applies
them to the tables of a data folder.
"""

from jobscope.session import ship_by_value

ship_by_value(__name__)
