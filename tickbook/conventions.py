"""Market conventions shared by the loader, the derived columns and the audits."""

# Regular trading session in exchange local time, with inclusive bounds and five-minute ticks.
EXCHANGE_ZONE = "America/Chicago"
SESSION_OPEN = "08:30:00"
SESSION_CLOSE = "15:00:00"
TICK_SECONDS = 300

# Option chain loaded at each tick. NUM_STRIKES is the highest strike in units of STRIKE_STEP.
NUM_EXPIRIES = 12
NUM_STRIKES = 500
FIRST_STRIKE = 100
STRIKE_STEP = 5
OPTION_KINDS = ("call", "put")
EXPIRY_TIME = "15:30:00"
EXPIRY_CYCLE = "WEEKLY"
CONTRACT_TYPE = "Option"

# Parameters for derived columns: the forward premium per expiry, the year lengths for calendar
# time and volatility time, and the floor on volatility time that keeps moneyness finite.
FORWARD_STEP = 0.1
CALENDAR_YEAR_SECONDS = 365 * 86_400
TRADING_YEAR_SECONDS = 252 * 86_400
MIN_VOLA_YEARS = 0.001
