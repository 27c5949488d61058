"""Column expressions for parsing the export's text formats.

All of them use only built-in Spark functions. Unparseable input returns null instead of raising an error,
regardless of ANSI mode.
"""
