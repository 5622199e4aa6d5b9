"""DataFrame transformations that are independent of the table store and the system clock."""
