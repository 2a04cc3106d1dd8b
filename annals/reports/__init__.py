"""Payment reports by payer, recipient, amount and period."""
