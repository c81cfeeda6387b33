"""Column expressions shared by the operators: time parsing, calendar
attributes, daylight rounding, condition text, distances, name keys and exact
decimal sums."""
