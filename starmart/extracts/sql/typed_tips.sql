SELECT * FROM typed_tips
