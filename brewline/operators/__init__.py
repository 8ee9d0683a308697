"""DataFrame -> DataFrame operators of the sales feature job."""
