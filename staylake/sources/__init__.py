"""Where data enters and leaves: message feeds, files, tables and the serving database."""
