"""DataFrame -> DataFrame operators over caller-named columns."""
