"""DataFrame -> DataFrame operators that the jobs in ``plans`` compose."""
