"""End-to-end jobs over a folder of exported tables, each a function of `(spark, folder)`.

Together they bring up to date a warehouse whose history ends in August 2025 and whose staging
tables extend to November. `closing` runs the analyses as of the end of that history, while
`catch_up` and `rebuild` run the loads on a copy, leaving the export unchanged. The dates are
defaults and can be overridden through arguments.
"""

from datetime import datetime

# The exclusive end of the loaded history, and the run timestamp of the catch-up load.
PERIOD_CLOSE_AS_OF = datetime(2025, 9, 1)
CATCH_UP_AS_OF = datetime(2025, 12, 1)
