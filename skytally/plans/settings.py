"""Default job parameters.

Reports run for a chosen local day and an `as_of` instant (UTC); local times
use `tz`.  The defaults describe the end of the recorded traffic period of
the bundled sample network; every job takes them as keyword arguments.
"""

DEFAULT_TZ = "Europe/Berlin"
DEFAULT_DAY = "2026-03-31"
DEFAULT_AS_OF = "2026-03-31 23:59:59"
