"""Small numeric helpers: distribution tails, p x p matrix finishing steps, Arrow UDFs."""
