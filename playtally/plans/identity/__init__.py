"""Identity graph linking devices to the accounts that signed in on them."""
