WITH $named_coins
SELECT * FROM named_coins
