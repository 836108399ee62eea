"""cyclebill: a PySpark card-billing engine.

Turns card transactions into monthly bills (cycle detection, totals, cash fees,
minimum due, due dates), links transactions to bills, checks data integrity,
services bills against payments (late fees, interest, status), renders PDF
statements on executors and prepares an e-mail outbox.  Every step is a
DataFrame-to-DataFrame function; I/O lives in ``cyclebill.sources``.
"""

__version__ = "0.1.0"
