SELECT * FROM typed_attributes
