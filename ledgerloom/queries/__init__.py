"""Every job and report as a function of a session and a data folder.

A data folder is an export of the system's tables and recorded traffic; see
:mod:`ledgerloom.sources.dataset`. Reports just read it. Jobs that write are rehearsed: they run in
a new scratch folder that starts from the exported tables, with the recorded traffic in place of
the network, and return what they stored. The data folder itself never changes.

Beside each module, a ``*_sql`` module states the same results in DuckDB's SQL, for the tests.
"""
